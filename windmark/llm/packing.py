"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  Pieces are dealt into groups
at random, and each group is packed on its own by first-fit decreasing: pieces in
falling length go to the first sequence with room, which a tournament tree over the
sequences' free space finds in logarithmic time.  Groups hold a couple of thousand
documents, so their number grows with the corpus and their size does not.
"""

from __future__ import annotations

import os
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import cache
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.llm.common import SHARED_BATCH_BYTES, durable, limit_arrow_batch_bytes, read_table
if TYPE_CHECKING:
    import pyarrow as pa

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
GROUP_DOCUMENTS = 2048
SEED = 5
# Encodings of words seen lately are kept, in about this much memory of each Python worker.
CACHED_BYTES = 384 << 20
# The same where the workers also run other stages of a pipeline; there the encodings go when a task ends.
SHARED_CACHED_BYTES = 48 << 20
# What a word and its ids take besides their own bytes, as entries of a dictionary.
ENTRY_BYTES = 170
# Texts are encoded about this much at a time.
ENCODED_BYTES = 1 << 20
# Words that the tokenizer takes as one text.
BATCH_WORDS = 100
# Words in Latin script, and the runs into which the vocabulary splits them.
PLAIN_WORD = r"[!-~À-ÖØ-öø-ÿ]+"
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+"

# The letter that stands for each byte in the vocabulary: itself where it is visible; spaces stay, as they part runs.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_LETTERS = "".join(chr(byte) if byte in _VISIBLE or byte == 0x20 else chr(256 + _HIDDEN.index(byte)) for byte in range(256))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def word_encoder(path: str, cached_bytes: int = CACHED_BYTES) -> Callable[[pa.Array | list[list[bytes]]], list[bytes]]:
    """A function that encodes texts given as lists of words: ``encode(texts) -> list of id bytes``.

    The vocabulary splits at white space before anything else, so a text's ids are
    those of its words in turn, and each distinct word is encoded once.  Ids are
    little-endian unsigned 32-bit numbers.  A null text has none.  An Arrow array of lists is read fastest.
    """
    import json

    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from tokenizers import Tokenizer

    # Tasks already keep all cores busy; threads of their own would only hold memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    whole: list[Tokenizer] = []
    # The same merges without normalising and splitting, for runs that need neither.
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    runs_only = Tokenizer.from_str(json.dumps(model | {
        "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}))
    vocabulary = model["model"]["vocab"]
    ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_run[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    # Words not seen since ``known`` was last full leave with ``older``, so that rare ones do not fill the memory.
    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}
    held = 0

    def values(column: pa.Array) -> list:
        return column.to_numpy(zero_copy_only=False).tolist()

    def learn(words: pa.Array) -> None:
        plain = pc.and_not(pc.match_substring_regex(words, f"^{PLAIN_WORD}$"), pc.match_substring(words, "<|"))
        others = values(words.filter(pc.invert(plain)))
        if others:
            if not whole:
                whole.append(Tokenizer.from_file(path))
            encoded = whole[0].encode_batch_fast(others, add_special_tokens=False)
            known.update((word.encode(), np.array(e.ids, "<u4").tobytes()) for word, e in zip(others, encoded))
        simple = words.filter(plain)
        if len(simple):
            # All runs are encoded in one go; a word's ids lie between the ends of its first and last run.
            split = pc.replace_substring_regex(pc.utf8_lower(simple), f"({RUNS})", r"\1 ")
            parts = values(split.cast(pa.binary()))
            batches = [charmap_decode(b"".join(parts[i:i + BATCH_WORDS]), "strict", BYTE_LETTERS)[0]
                       for i in range(0, len(parts), BATCH_WORDS)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in runs_only.encode_batch_fast(batches, add_special_tokens=False)])
            run_ends = 4 * np.flatnonzero(ends_run[ids]) + 4
            ends, raw = run_ends[np.cumsum(pc.count_substring(split, " ")) - 1].tolist(), ids.tobytes()
            known.update((word, raw[start:end]) for word, start, end in zip(values(simple.cast(pa.binary())), [0, *ends], ends))

    def encode(texts: pa.Array | list[list[bytes]]) -> list[bytes]:
        nonlocal known, older, held
        if held > cached_bytes // 2:
            known, older, held = {}, known, 0
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.list_(pa.string()))
        coded = texts.flatten().dictionary_encode()
        words = values(coded.dictionary.cast(pa.binary()))
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        known.update((words[i], older[words[i]]) for i in missing if words[i] in older)
        new = [i for i in missing if words[i] not in known]
        if new:
            learn(coded.dictionary.take(pa.array(new)))
        for i in missing:
            found[i] = known[words[i]]
            held += len(words[i]) + len(found[i]) + ENTRY_BYTES
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        lengths = pc.fill_null(pc.binary_length(ids), 0).to_numpy()
        # Where each text's ids end, from the words that it has.
        ends = np.append(0, np.cumsum(lengths))[np.cumsum(pc.fill_null(pc.list_value_length(texts), 0))].tolist()
        raw = memoryview(ids.buffers()[2] or b"")
        return [bytes(raw[start:end]) for start, end in zip([0, *ends], ends)]

    return encode


@cache
def kept_word_encoder(path: str, cached_bytes: int = CACHED_BYTES) -> Callable[[pa.Array | list[list[bytes]]], list[bytes]]:
    """An encoder that a Python worker keeps, and so the words it knows, from one task to the next."""
    return word_encoder(path, cached_bytes)


def token_pieces(docs: DataFrame, path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN, cached_bytes: int = CACHED_BYTES, keep_encoder: bool = True) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each document's tokens, cut at every full sequence.

    ``docs`` has ``doc_id, text``.  A document's ids end with ``end_token``, so null and
    empty texts have that one.  ``ids`` holds little-endian unsigned 32-bit numbers.
    With less in ``cached_bytes``, workers need less memory and encode rare words more often.
    Without ``keep_encoder`` they hold none of it once a task is done.
    """

    def cut(batches: Iterator) -> Iterator:
        import struct

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        encoder = kept_word_encoder if keep_encoder else word_encoder
        encode, last, width = encoder(path, cached_bytes), struct.pack("<I", end_token), 4 * sequence_tokens
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text")
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype("int64"))
            at = 0
            while at < batch.num_rows:
                begin, done = at, sizes[at - 1] if at else 0
                at = max(at + 1, int(np.searchsorted(sizes, done + ENCODED_BYTES)))
                rows = []
                for doc_id, ids in zip(doc_ids[begin:at].to_pylist(), encode(pc.ascii_split_whitespace(texts[begin:at]))):
                    ids += last
                    rows += [(doc_id, i // 4, len(ids[i:i + width]) // 4, len(ids) // 4, ids[i:i + width])
                             for i in range(0, len(ids), width)]
                columns = [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of every length, and its offset there, by first-fit decreasing.

    Equal lengths keep their order.  Lengths are 1 to ``capacity``.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    # The winner of each match is the larger free space below; node 1 is the final.
    free = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length, node = lengths[i], 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS,
                seed: int = SEED) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (``doc_id, start, length`` and any other columns).

    Within a sequence, offsets run on without gaps from 0.  Full pieces are sequences of
    their own, with numbers below 0, and take no part in the packing.  Repeated pieces are packed each time.  Columns of the two names are replaced.  No pieces give no rows.
    """
    # Numbers of repeated pieces differ, so that those too spread over all groups.
    pieces = pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id())
    full, partial = pieces.where(F.col("length") >= sequence_tokens), pieces.where(F.col("length") < sequence_tokens)
    groups = max(1, -(-partial.count() // group_documents))
    grouped = partial.withColumn("sequence_id", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_piece"), F.lit(groups))).drop("_piece")

    def pack(pdf):
        pdf = pdf.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        bins, offsets = first_fit_decreasing(pdf["length"].tolist(), sequence_tokens)
        return pdf.assign(sequence_id=[int(pdf["sequence_id"].iloc[0]) << 32 | b for b in bins], offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema) + ", offset long"
    packed = grouped.groupBy("sequence_id").applyInPandas(pack, schema)
    return packed.unionByName(full.withColumns({"sequence_id": -1 - F.col("_piece"), "offset": F.lit(0).cast("long")}).drop("_piece"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place in a sequence."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())
    placed = pack_pieces(durable(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, path: str) -> DataFrame:
    """``sequence_id, doc_ids, ids``: the packed sequences themselves, pieces joined in order."""
    limit_arrow_batch_bytes(docs.sparkSession, SHARED_BATCH_BYTES)
    placed = pack_pieces(durable(token_pieces(docs, path, cached_bytes=SHARED_CACHED_BYTES, keep_encoder=False)))
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return parts.select("sequence_id", F.col("p.doc_id").alias("doc_ids"), joined.alias("ids"))
