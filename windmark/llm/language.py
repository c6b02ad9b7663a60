"""Language identification by prediction by partial matching (PPM).

For every language, a tree of byte contexts of up to ``ORDER`` bytes counts what
followed them in sample texts.  The counts are then frozen.  A byte's probability
comes from the longest known context that it was seen in; every longer one adds an
escape probability (method C).  The sum of -log2 of these is the number of bits the
language's model needs for a text, and the language that needs fewest wins.

Contexts start at the white space before a word, so a word costs the same wherever it
stands, and each distinct word is scored once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.llm.common import DOCUMENT_COLUMNS, SHARED_BATCH_BYTES, limit_arrow_batch_bytes, read_table

ORDER = 3
# Sample texts for each language; the only part of the table that training reads.
SAMPLE_TEXTS = 200
# Languages with fewer labelled texts than others are learned from what there is.
MAX_LANGUAGES = 500
CACHED_WORDS, CACHED_BYTES = 200_000, 16 << 20
# Words summed, characters and bytes scored at a time.
CHUNK_WORDS, CHUNK_CHARACTERS, CHUNK_BYTES = 65536, 1 << 20, 1 << 18
UNKNOWN = "und"
# Bits a byte of difference at which a verdict counts as fully certain.
CERTAIN_BITS = 0.5
# Documents below this score are too mixed or too short to call.
LEAST_SCORE = 0.01


class ContextModels:
    """Follower counts of byte contexts, for several languages side by side.

    ``counts`` holds, per context with one following byte, how often each language has
    it; ``totals`` holds, per context, all followers and how many kinds of them.
    """

    def __init__(self, samples: list[tuple[str, str]], order: int = ORDER):
        self.order = order
        self.languages = sorted({language for language, _ in samples})
        counts: dict[bytes, list[int]] = {}
        for at, language in enumerate(self.languages):
            words = Counter(w for named, text in samples if named == language for w in _words(text))
            for word, n in words.items():
                line = b" " + word + b" "
                for end in range(1, len(line)):
                    for start in range(max(0, end - order), end + 1):
                        counts.setdefault(line[start:end + 1], [0] * len(self.languages))[at] += n
        totals: dict[bytes, list[list[int]]] = {}
        for gram, held in counts.items():
            total = totals.setdefault(gram[:-1], [[0, 0] for _ in self.languages])
            for at, n in enumerate(held):
                total[at][0] += n
                total[at][1] += n > 0
        self.counts = {gram: tuple(held) for gram, held in counts.items()}
        self.totals = {context: tuple(map(tuple, total)) for context, total in totals.items()}

    def byte_bits(self, gram: bytes) -> tuple[float, ...]:
        """Bits each language needs for the last byte of ``gram`` after the others."""
        none, bits = ((0, 0),) * len(self.languages), []
        for at in range(len(self.languages)):
            spent, start = 0.0, 0
            while start < len(gram):
                total, kinds = self.totals.get(gram[start:-1], none)[at]
                seen = self.counts.get(gram[start:], (0,) * len(self.languages))[at]
                if seen:
                    spent -= log2(seen / (total + kinds))
                    break
                if total:
                    spent -= log2(kinds / (total + kinds))
                start += 1
            bits.append(spent if start < len(gram) else spent + 8.0)
        return tuple(bits)

    def known_part(self, gram: bytes) -> bytes:
        """The end of ``gram`` that decides its last byte's bits: contexts that no language has cost nothing."""
        while len(gram) > 1 and gram[:-1] not in self.totals:
            gram = gram[1:]
        return gram

    def text_scorer(self) -> Callable[[list[str]], np.ndarray]:
        """A function giving, per text, the bits that each language needs for all of it.

        Each distinct run of bytes up to the order, and from those each distinct word, is
        scored once; rows of ``runs`` and ``words`` hold the bits by language.
        """
        order, languages = self.order, len(self.languages)
        run_at: dict[bytes, int] = {}
        known_at: dict[bytes, int] = {}
        word_at: dict[bytes, int] = {}
        runs, words, cached_bytes = np.zeros((0, languages)), np.zeros((0, languages)), 0

        def learn(new: list[bytes]) -> None:
            nonlocal runs, words
            bits = np.zeros((len(new), languages))
            for owners, starts, grams in _gram_batches(new, order):
                if len(run_at) > CACHED_WORDS:
                    run_at.clear()
                if len(known_at) > 2 * CACHED_WORDS:
                    run_at.clear()
                    known_at.clear()
                    runs = runs[:0]
                fresh = []
                for gram in set(grams).difference(run_at):
                    known = self.known_part(gram)
                    if known not in known_at:
                        known_at[known] = len(runs) + len(fresh)
                        fresh.append(self.byte_bits(known))
                    run_at[gram] = known_at[known]
                if fresh:
                    runs = np.vstack([runs, fresh])
                bits[owners] += np.add.reduceat(runs[[run_at[gram] for gram in grams]], starts)
            word_at.update(zip(new, range(len(words), len(words) + len(new))))
            words = np.vstack([words, bits])

        def text_bits(texts: list[str]) -> np.ndarray:
            nonlocal words, cached_bytes
            if len(word_at) > CACHED_WORDS or cached_bytes > CACHED_BYTES:
                word_at.clear()
                words, cached_bytes = words[:0], 0
            found = [_words(text) for text in texts]
            new = set().union(*found).difference(word_at)
            if new:
                learn(list(new))
                cached_bytes += sum(map(len, new))
            totals = np.zeros((len(texts), languages))
            for total, own in zip(totals, found):
                for at in range(0, len(own), CHUNK_WORDS):
                    total += words[[word_at[word] for word in own[at:at + CHUNK_WORDS]]].sum(axis=0)
            return totals

        return text_bits


def _gram_batches(words: list[bytes], order: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """The bytes of ``words`` to score, each with its context, in batches of bounded size.

    Yields the numbers of a batch's words, where each begins, and the byte runs.  A word too
    long for one batch, as in encoded data, goes on in the next.
    """
    owners, starts, grams = [], [], []
    for at, word in enumerate(words):
        line = b" " + word + b" "
        for begin in range(1, len(line), CHUNK_BYTES):
            owners.append(at)
            starts.append(len(grams))
            grams += [line[max(0, end - order):end + 1] for end in range(begin, min(begin + CHUNK_BYTES, len(line)))]
            if len(grams) >= CHUNK_BYTES:
                yield owners, starts, grams
                owners, starts, grams = [], [], []
    if grams:
        yield owners, starts, grams


def _words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").split()


def sample_texts(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> list[tuple[str, str]]:
    """At most ``texts`` whole texts of each language, chosen by a hash of their id.

    ``labelled`` has ``doc_id, text, lang``; rows without a text or language are passed over.
    """
    usable = labelled.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    spread = 1 << 30
    # Keep, per language, the share of hashes that gives about the number wanted, then cut to it.
    share = {r["lang"]: min(spread, int(1.2 * spread * (texts + 20) / r["count"])) for r in sizes}
    if not share:
        return []
    limits = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    hashed = usable.withColumn("h", F.pmod(F.xxhash64("doc_id"), F.lit(spread)))
    rows = hashed.where(F.col("h") < limits[F.col("lang")]).select("h", "doc_id", "lang", "text").collect()
    taken: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (r.h, r.doc_id or 0)):
        taken.setdefault(row.lang, []).append((row.lang, row.text))
    return [pair for language in sorted(taken) for pair in taken[language][:texts]]


def language_udf(samples: list[tuple[str, str]], order: int = ORDER) -> Callable[..., Column]:
    """Column function: text to ``struct(lang, score)`` under models of the given samples.

    ``lang`` is ``und`` with score 0 for a null text, one without a letter, or where there
    is nothing to learn from.  ``score`` is 0 to 1: the bits a byte by which the best
    language beats the second, against a certain verdict.  Ties go to the first language.
    """
    models = SparkSession.active().sparkContext.broadcast(ContextModels(samples, order))

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, text_bits = models.value.languages, models.value.text_scorer()

        def verdicts(texts: list[str]) -> Iterator[dict]:
            if len(languages) == 1:
                yield from ({"lang": languages[0], "score": 1.0} for _ in texts)
                return
            for text, bits in zip(texts, text_bits(texts).tolist()):
                best, second = sorted(bits)[:2]
                yield {"lang": languages[bits.index(best)], "score": min(1.0, (second - best) / len(text) / CERTAIN_BITS)}

        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for batch in batches:
            results, waiting, size = [{"lang": UNKNOWN, "score": 0.0}] * len(batch), {}, 0
            for i, value in enumerate(batch):
                text = value.as_py()
                if languages and text and any(map(str.isalpha, text)):
                    waiting[i] = text
                    size += len(text)
                if waiting and (size >= CHUNK_CHARACTERS or i == len(batch) - 1):
                    for at, found in zip(waiting, verdicts(list(waiting.values()))):
                        results[at] = found
                    waiting, size = {}, 0
            yield pa.array(results, kind)

    return F.arrow_udf(identify, "struct<lang: string, score: double>")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the ids is kept out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    identify = language_udf(sample_texts(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def known_language(docs: DataFrame) -> DataFrame:
    """Documents in a language that the table's own labels teach; ``lang`` becomes the predicted one.

    Documents without letters, and those that two languages fit about equally well, go.
    Where no labels can be learned from, all that have letters stay, as UNKNOWN.
    """
    limit_arrow_batch_bytes(docs.sparkSession, SHARED_BATCH_BYTES)
    kept = docs.select(*DOCUMENT_COLUMNS)
    samples = sample_texts(kept)
    if not samples:
        return kept.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(UNKNOWN)).select(*DOCUMENT_COLUMNS)
    # Not to be evaluated again for the filter.
    identify = language_udf(samples).asNondeterministic()
    found = kept.withColumn("found", identify("text")).where(F.col("found.score") >= LEAST_SCORE)
    return found.withColumn("lang", F.col("found.lang")).select(*DOCUMENT_COLUMNS)
