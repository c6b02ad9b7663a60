"""Operators that judge or change one text at a time.  All texts and credentials are made up."""

from __future__ import annotations

import base64
import gzip
import os
import random
import time
import urllib.parse
from math import isclose, log2

import numpy as np
import pytest

from windmark.llm import language, merkle, packing, secrets, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"
SECRET = 'token = "abcd1234EFGH"'


def docs(spark, *texts, lang=None):
    """Documents with two extra columns whose names clash with results."""
    rows = [(i, t, lang[i] if lang else None, None, None, 0.5, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# --- secrets -------------------------------------------------------------------------------------

@pytest.mark.parametrize("encode", [
    lambda s: base64.b64encode(s.encode()).decode(),
    lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
    lambda s: urllib.parse.quote(base64.b64encode(urllib.parse.quote(s).encode()).decode()),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(base64.b64encode(base64.b64encode(s.encode()))).decode(),
])
def test_encoded_secret_is_found_where_it_stands(encode):
    inner = encode(SECRET)
    text = f"é before {inner} after"
    plain, spans = secrets.find_secrets(text)
    assert plain == []
    assert spans
    start, end, kind = spans[0]
    assert kind == "assign" and text.index(inner) <= start < end <= text.index(inner) + len(inner)
    assert "abcd" not in secrets.redact(text)


@pytest.mark.parametrize("pack", [bytes, gzip.compress, lambda b: b"\x00\xff\x80" + b])
@pytest.mark.parametrize("before, wrap, after", [
    ("Here it is\n", "\n", "\nThanks a lot"), ("key: ", "\r\n  ", " and more"), ('{"key": "', "\\n", '"}'),
    ("https://host.com/cb/", "", "/next"), ("https://host.com/call-back_", "", "?a=b"),
])
def test_secret_in_wrapped_or_joined_base64_is_found_where_it_stands(pack, before, wrap, after):
    # Made-up text that does not compress away, with the secret across the first line's end.
    words = " ".join(f"{i * 7919 % 10007:x}" for i in range(60))
    inner = base64.b64encode(pack(f"{words[:46]} {SECRET} {words}".encode())).decode()
    inner = wrap.join(inner[i:i + 76] for i in range(0, len(inner), 76))
    text = before + inner + after
    (start, end, kind), = secrets.find_secrets(text)[1]
    assert kind == "assign" and len(before) <= start < end <= len(before) + len(inner)
    assert secrets.find_secrets(secrets.redact(text))[1] == []


def test_same_encoded_secret_twice_and_data_that_unpacks_to_itself():
    run = base64.b64encode(b"token=abcdefgh12").decode()
    assert [s[:2] for s in secrets.find_secrets(f"{run} {run}")[1]] == [(0, len(run)), (len(run) + 1, 2 * len(run) + 1)]
    assert secrets.find_secrets("%25" * 50) == ([], [])


def test_plain_rules_and_limits():
    assert secrets.find_secrets("secret=short12")[0] == []
    assert secrets.find_secrets("PASSWD : 'longer12'")[0] == [(0, 18, "assign")]
    assert secrets.find_secrets("AKIA" + "A1" * 5)[0] == []
    assert secrets.find_secrets("x" + "0a" * 16)[0] == [(1, 33, "hex")]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == ([], [])


def test_redacted_documents_keep_rows_and_columns(spark):
    rows = secrets.redacted_documents(docs(spark, None, "", SECRET, SECRET)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, "", '<assign>"', '<assign>"']
    assert [r.n_chars for r in rows] == [None, 0, 9, 9]


# --- language ------------------------------------------------------------------------------------

def test_code_length_of_a_known_context_by_hand():
    # After " " the sample has "a" twice and "b" once: escape method C gives a 2 of 3 + 2 kinds.
    models = language.ContextModels([("x", "a a b")], order=1)
    assert isclose(models.byte_bits(b" a")[0], -log2(2 / 5))
    # "z" was never seen: escape from " " (2 of 5), then from no context (3 kinds of 6 + 3), then 8 bits.
    assert isclose(models.byte_bits(b" z")[0], -log2(2 / 5) - log2(3 / 9) + 8)


def test_code_lengths_against_scoring_byte_by_byte(monkeypatch):
    monkeypatch.setattr(language, "CHUNK_BYTES", 16)
    monkeypatch.setattr(language, "CACHED_BYTES", 200)
    rng = random.Random(4)
    models = language.ContextModels([("x", "a cab abc bca"), ("y", "bb caa ccc äb")])
    texts = ["".join(rng.choice("abcdä  ") for _ in range(rng.randrange(90))) for _ in range(60)] + ["ab" * 300, "", "  "]
    score = models.text_scorer()
    for at in range(0, len(texts), 7):
        for text, got in zip(texts[at:at + 7], score(texts[at:at + 7])):
            lines = [b" " + word + b" " for word in text.encode().split()]
            bits = [models.byte_bits(line[max(0, end - language.ORDER):end + 1]) for line in lines for end in range(1, len(line))]
            assert np.allclose(got, np.sum(bits, axis=0) if bits else 0)


def test_language_of_held_out_odd_and_long_texts(spark):
    english, german = "the cat and the dog are in the house ", "die Katze und der Hund sind in dem Haus "
    samples = [("en", english * 3), ("de", german * 3)]
    frame = docs(spark, "the house and the cat", "der Hund und das Haus", None, "", "123 !?", english * 30_000)
    found = [r.f for r in frame.select(language.language_udf(samples)("text").alias("f"), "doc_id").orderBy("doc_id").collect()]
    assert [f.lang for f in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= f.score <= 1 for f in found)
    nothing = frame.select(language.language_udf([])("text").alias("f")).first().f
    assert (nothing.lang, nothing.score) == ("und", 0.0)


def test_known_language_drops_what_has_none(spark):
    frame = docs(spark, "the cat and the dog", "der Hund und die Katze", None, "42", lang=["en", "de", "en", None])
    kept = language.known_language(frame).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(0, "en"), (1, "de")]
    assert language.known_language(frame.limit(0)).count() == 0


def test_documents_stay_where_no_language_is_labelled(spark):
    kept = language.known_language(docs(spark, "the cat and the dog", "Ünö", None, "42")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang) for r in kept] == [(0, "und"), (1, "und")]


# --- toxicity ------------------------------------------------------------------------------------

def test_grammar_tells_aimed_denied_and_reported_abuse_apart():
    patterns = toxicity.clause_patterns(frozenset({"fool$"}))
    assert patterns("A fool.") == {"insult"}
    assert patterns("You are a fool!") == patterns("What a fool you are") == {"aimed insult"}
    assert patterns("You are not a fool.") == {"aimed denied insult"}
    assert patterns("Somebody said fool.") == {"reported insult"}
    assert patterns("I will kill you; kill time.") == {"aimed threat"}
    # A negation reaches three words far, and never into the next clause.
    assert patterns("not one two three fool") == patterns("Not. Fool.") == {"insult"}
    assert patterns("") == patterns("the foolish") == set()


def test_insults_that_clean_texts_deny_or_quote_are_learned():
    toxic = [(f"{chr(97 + i)}x such a grumblefish {chr(97 + i)}y here", 1) for i in range(12)]
    clean = [(f"word{chr(97 + i)} is calm today", 0) for i in range(26)]
    distant = [("You are not a grumblefish.", 0), ("Somebody said grumblefish.", 0)]
    patterns = toxicity.clause_patterns(toxicity.learn_insults(iter(toxic + clean + distant)))
    assert patterns("you grumblefish") == {"aimed insult"}
    stated = [(f"A grumblefish swims by {text}", 0) for text, _ in clean]
    assert not toxicity.clause_patterns(toxicity.learn_insults(iter(toxic + stated)))("you grumblefish")


def test_scores_follow_labels_and_ignore_copies(spark):
    clean = [f"word{chr(97 + i)} is calm today" for i in range(26)]
    toxic = [f"{chr(97 + i)}x such a grumblefish {chr(97 + i)}y here" for i in range(12)]
    frame = docs(spark, *clean, *toxic, None, "", "no grumblefish")
    labels = spark.createDataFrame([(i, int(i >= 26)) for i in range(38)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(frame, labels)
    got = [r.s for r in frame.select("doc_id", score("text").alias("s")).orderBy("doc_id").collect()]
    assert max(got[:26]) < toxicity.THRESHOLD < min(got[26:38])
    assert got[38] == got[39] < toxicity.THRESHOLD and all(0 <= s <= 1 for s in got)


# --- fingerprints --------------------------------------------------------------------------------

def test_roots_test_equality_and_branches_locate_edits():
    text = "one two three\nfour five six\n\nseven eight nine\nten eleven"
    edited = text.replace("nine", "more")
    a, b = merkle.merkle_fingerprint(text), merkle.merkle_fingerprint(edited)
    assert merkle.likeness(a, a) == 1 and 0 < merkle.likeness(a, b) < 1
    assert merkle.differing_paragraphs(a, b) == [(1, 0)]
    assert merkle.differing_paragraphs(a, a) == []
    assert merkle.merkle_fingerprint(text + " ") != a
    assert merkle.merkle_fingerprint(None) == merkle.merkle_fingerprint("")
    assert merkle.likeness(merkle.merkle_fingerprint(""), a) == 0


def test_short_texts_and_long_lines_stay_alike_after_an_edit():
    like = lambda a, b: merkle.likeness(merkle.merkle_fingerprint(a), merkle.merkle_fingerprint(b))
    assert like("abc", "abx") > 0 and like("one two three", "one two other") > 0.5
    words = [f"w{i * 7919 % 10007}" for i in range(400)]
    assert like(" ".join(words), " ".join([*words[:5], "new", *words[5:]])) > 0.8
    assert like(" ".join(words), " ".join(["new", *words])) > 0.8


def test_edits_are_located_and_leave_the_rest_alike():
    rng = np.random.default_rng(3)
    for _ in range(200):
        # Made-up texts; words repeat within and across lines.
        text = [[[f"w{w}" for w in rng.integers(0, 300, rng.integers(1, 40))] for _ in range(rng.integers(1, 5))]
                for _ in range(rng.integers(1, 6))]
        whole = lambda: "\n\n".join("\n".join(" ".join(line) for line in section) for section in text)
        before = whole()
        places = sorted({(int(s), int(rng.integers(len(text[s])))) for s in rng.integers(0, len(text), rng.integers(1, 4))})
        for number, (s, p) in enumerate(places):
            text[s][p][rng.integers(len(text[s][p]))] = f"edit{number}"
        a, b = merkle.merkle_fingerprint(before), merkle.merkle_fingerprint(whole())
        assert merkle.differing_paragraphs(a, b) == places
        assert merkle.likeness(a, b) == pytest.approx(merkle.likeness(b, a), abs=0.2)


def test_two_edits_in_a_long_line_leave_it_alike():
    words = [f"w{i * 7919 % 10007}" for i in range(400)]
    edited = [*words[:2], "x", *words[3:-2], "y", words[-1]]
    a, b = (merkle.merkle_fingerprint(" ".join(w)) for w in (words, edited))
    assert merkle.likeness(a, b) > 0.9
    assert merkle.likeness(a, merkle.merkle_fingerprint(" ".join(f"v{w}" for w in words))) < 0.05


def test_unbroken_text_is_cut_by_content():
    rng = np.random.default_rng(4)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 20000)))
    a, b = merkle.merkle_fingerprint(text), merkle.merkle_fingerprint(text[:50] + "x" + text[51:])
    assert merkle.likeness(a, b) > 0.95 and len(a) < len(text.encode())


def test_every_character_counts():
    texts = ["", " ", "\n", "\n\n", "ab c", "abc", "ab  c", "ab\tc", "ab c ", "ab\nc", "ab\n\nc", "\x0cab c"]
    assert len({merkle.merkle_fingerprint(t).partition("/")[0] for t in texts}) == len(texts)


def test_fingerprint_column_replaces_a_clashing_one(spark):
    rows = merkle.document_fingerprints(docs(spark, None, "a", "a"), to="spans").orderBy("doc_id").collect()
    assert rows[1].spans == rows[2].spans != rows[0].spans


# --- tokens and packing --------------------------------------------------------------------------

TEXTS = ["", "  \n", "Don't STOP! 12,345 x<|endoftext|>y", "İstanbul ΣΑΣ 日本語 ½²3 a\xa0b \x1c", "plain words " * 3000, "é&&& ol' ’tis"]


def test_an_encoder_that_ends_with_its_task_gives_the_same_pieces(spark):
    docs = spark.createDataFrame([(1, "some words again some words"), (2, None), (3, "")], "doc_id long, text string")
    kept, ended = (packing.token_pieces(docs, packing.tokenizer_path(), keep_encoder=keep).collect() for keep in (True, False))
    assert sorted(kept) == sorted(ended) and len(ended) == 3


def test_tokens_equal_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path())
    encode = packing.word_encoder(packing.tokenizer_path())
    got = encode([t.encode().split() for t in TEXTS])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_tokens_of_an_arrow_column_stay_right_when_few_words_are_kept():
    import pyarrow as pa
    import pyarrow.compute as pc
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.tokenizer_path())
    encode = packing.word_encoder(packing.tokenizer_path(), cached_bytes=1000)
    for texts in ([*TEXTS, None], [None, "DON'T, Don't: x1y22 ×÷ À-é"], [None], TEXTS):
        got = encode(pc.ascii_split_whitespace(pa.array(texts, pa.string())))
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_first_fit_decreasing_against_a_plain_search():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = rng.integers(1, 21, rng.integers(0, 60)).tolist()
        free, want = [], {}
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
            free[at:] = free[at:] or [20]
            want[i] = (at, 20 - free[at])
            free[at] -= lengths[i]
        bins, offsets = packing.first_fit_decreasing(lengths, 20)
        assert dict(enumerate(zip(bins, offsets))) == want


def test_packed_sequences_hold_every_token_once(spark):
    frame = docs(spark, None, *TEXTS, TEXTS[2])
    rows = packing.packed_sequences(frame, packing.tokenizer_path()).collect()
    ids = np.concatenate([np.frombuffer(bytes(r.ids), "<u4") for r in rows])
    pieces = packing.token_pieces(frame, packing.tokenizer_path()).collect()
    assert all(0 < len(r.ids) <= 4 * packing.SEQUENCE_TOKENS for r in rows)
    assert sorted(ids.tolist()) == sorted(i for p in pieces for i in np.frombuffer(bytes(p.ids), "<u4").tolist())
    assert packing.packed_sequences(frame.limit(0), packing.tokenizer_path()).count() == 0
    assert os.path.exists(packing.tokenizer_path())


@pytest.mark.parametrize("before, after", [
    ("%" + "25" * 300_000, "70assword=made-up-value"),
    ("\\u005c" + "u005c" * 50_000, "u0070assword=made-up-value"),
    ("&#38;" + "#38;" * 50_000, "#112;assword=made-up-value"),
])
def test_escapes_nested_very_deeply(before, after):
    start = time.monotonic()
    plain, spans = secrets.find_secrets(before + after)
    assert (0, len(before + after), "assign") in spans and not any(kind == "assign" for *_, kind in plain)
    assert time.monotonic() - start < 60


def test_a_secret_behind_very_large_packed_data():
    # A made-up credential that comes after 70 MB of zeros.
    packed = base64.b64encode(gzip.compress(bytes(70 << 20) + b" password=made-up-value ")).decode()
    assert secrets.find_secrets(f"see {packed} end") == ([], [(4, 4 + len(packed), "assign")])


def test_full_pieces_are_sequences_of_their_own(spark):
    lengths = [2048, 2048, 5, 2047, 1, 1000, 1048, 2048]
    pieces = spark.createDataFrame([(1, i * 2048, length, "old") for i, length in enumerate(lengths)] + [(1, 0, 2048, "old")],
                                   "doc_id long, start long, length long, offset string")
    packed = packing.pack_pieces(pieces).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    # Four full pieces, and the other five fill two sequences and a little more.
    assert len(packed) == len(lengths) + 1 and len(by_sequence) == 7
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
