"""Document fingerprints as Merkle trees over sections, paragraphs and short pieces.

A text is cut into sections (at blank lines), paragraphs (lines) and pieces of a few
words.  Every level is hashed over the hashes below it, so equal roots mean equal
texts, and comparing two trees from the top finds what an edit touched by opening
only the branches that differ.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from hashlib import blake2b
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line's first words are pieces of their own, the first one in twos of its bytes, so
# short lines have several.  After them about one word in PIECE_WORDS ends a piece.
SINGLE_WORDS, PIECE_WORDS, MOST_WORDS = 3, 6, 24
# A word with the space before it.  Longer unbroken runs end at certain bytes, wherever these stand.
WORD = re.compile(rb"\s*(?:\S{1,24}+(?!\S)|\S{0,23}?[\x81\x91\xa1\xb1AQaq1]|\S{1,24})|\s+")
HASH_BYTES = 16
# What a fingerprint keeps of a hash: four characters for a piece, eight for a branch.
PIECE_BYTES, BRANCH_BYTES = 3, 6
PIECE_CHARS = 4

Node = tuple[str, list]


def _hash(data: bytes) -> bytes:
    return blake2b(data, digest_size=HASH_BYTES).digest()


def _cut(line: bytes) -> list[bytes]:
    """A line's pieces, which joined give the line.

    Words decide by themselves where a piece ends, so after an edit the old cuts soon return.
    """
    words = WORD.findall(line)
    if not words:
        return []
    pieces = [words[0][i:i + 2] for i in range(0, len(words[0]), 2)] + words[1:SINGLE_WORDS]
    start = SINGLE_WORDS
    for end, word in enumerate(words[start:], start + 1):
        if crc32(word) % PIECE_WORDS == 0 or end - start == MOST_WORDS:
            pieces.append(b"".join(words[start:end]))
            start = end
    return pieces + [b"".join(words[start:])] * (start < len(words))


def merkle_fingerprint(text: str | None) -> str:
    """``root/section;section``, a section being ``hash:paragraph,paragraph``.

    A paragraph is its hash followed by those of its pieces.  Hashes are made from the
    whole hashes below them and then shortened, but for the root's 128 bits, so only
    equal texts have equal fingerprints.  A null text counts as empty.
    """
    sections, branches = [], []
    for section in (text or "").encode("utf-8", "surrogatepass").split(b"\n\n"):
        paragraphs, below = [], []
        for line in section.split(b"\n"):
            pieces = [_hash(piece) for piece in _cut(line)]
            own = _hash(b"".join(pieces))
            below.append(own)
            paragraphs.append(urlsafe_b64encode(own[:BRANCH_BYTES] + b"".join([p[:PIECE_BYTES] for p in pieces])).decode())
        branches.append(_hash(b"".join(below)))
        sections.append(f"{urlsafe_b64encode(branches[-1][:BRANCH_BYTES]).decode()}:{','.join(paragraphs)}")
    return f"{_hash(b''.join(branches)).hex()}/{';'.join(sections)}"


def _sections(fingerprint: str) -> list[Node]:
    """The nodes below the root: ``(hash, paragraphs)``, with paragraphs still closed."""
    parts = (s.partition(":") for s in fingerprint.partition("/")[2].split(";"))
    return [(branch, paragraphs.split(",")) for branch, _, paragraphs in parts]


def _pieces(paragraphs: list[str]) -> list[str]:
    return [p[i:i + PIECE_CHARS] for p in paragraphs for i in range(2 * PIECE_CHARS, len(p), PIECE_CHARS)]


def _weight(paragraphs: list[str]) -> int:
    """How many pieces the paragraphs have."""
    return sum(map(len, paragraphs)) // PIECE_CHARS - 2 * len(paragraphs)


def _without_shared(a: list, b: list, key: Callable) -> tuple[list, list]:
    """Both lists without the entries that they share, wherever these stand."""
    shared = Counter(map(key, a)) & Counter(map(key, b))
    if not shared:
        return a, b
    rests = []
    for side in (a, b):
        spare, rest = shared.copy(), []
        for entry in side:
            if spare[key(entry)] > 0:
                spare[key(entry)] -= 1
            else:
                rest.append(entry)
        rests.append(rest)
    return rests[0], rests[1]


def _changes(a: list[str], b: list[str]) -> list[tuple[int, int, int, int]]:
    """``(i, j, k, l)`` for each stretch where ``a[i:j]`` became ``b[k:l]``, in order.

    Entries that occur once on either side are matched as far as they keep their order
    (a longest rising sequence), and matches then grow in both directions.
    """
    common = set(a) & set(b)
    counts_a, counts_b = (Counter(x for x in side if x in common) for side in (a, b))
    at = {x: k for k, x in enumerate(b) if counts_b[x] == 1}
    tops, ends, links = [], [], []
    for i, x in enumerate(a):
        if counts_a[x] == 1 and x in at:
            place = bisect_left(tops, at[x])
            links.append((i, at[x], ends[place - 1] if place else None))
            tops[place:place + 1], ends[place:place + 1] = [at[x]], [len(links) - 1]
    matched, link = [(len(a), len(b))], ends[-1] if ends else None
    while link is not None:
        i, k, link = links[link]
        matched.append((i, k))

    found, i, k = [], 0, 0
    for j, l in reversed(matched):
        while i < j and k < l and a[i] == b[k]:
            i, k = i + 1, k + 1
        end_a, end_b = j, l
        while end_a > i and end_b > k and a[end_a - 1] == b[end_b - 1]:
            end_a, end_b = end_a - 1, end_b - 1
        if end_a > i or end_b > k:
            found.append((i, end_a, k, end_b))
        i, k = j, l
    return found


def likeness(a: str, b: str) -> float:
    """The share of pieces that two fingerprints have in common, 0 to 1.

    Equal roots give 1 at once.  Otherwise equal sections match wherever they stand;
    only the others are opened, and of their paragraphs again only those without an
    equal one, whose pieces are then compared in order.
    """
    if a.partition("/")[0] == b.partition("/")[0]:
        return 1.0
    sections_a, sections_b = _sections(a), _sections(b)
    all_a, all_b = (sum(_weight(paragraphs) for _, paragraphs in side) for side in (sections_a, sections_b))
    if not all_a or not all_b:
        return 0.0
    opened = ([p for _, paragraphs in side for p in paragraphs]
              for side in _without_shared(sections_a, sections_b, lambda section: section[0]))
    rest_a, rest_b = map(_pieces, _without_shared(*opened, lambda paragraph: paragraph[:2 * PIECE_CHARS]))
    changed = sum(j - i for i, j, _, _ in _changes(rest_a, rest_b))
    return (all_a - changed) / max(all_a, all_b)


def differing_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` positions in the first text, from 0, that an edit touched.

    Sections with equal hashes are not opened.  What only the second text has is
    reported at the paragraph that it follows, or at the first one.
    """
    if a.partition("/")[0] == b.partition("/")[0]:
        return []
    sections_a, sections_b = _sections(a), _sections(b)
    found = set()
    for i, j, k, l in _changes([s[0] for s in sections_a], [s[0] for s in sections_b]):
        if i == j:
            found.add((i - 1, len(sections_a[i - 1][1]) - 1) if i else (0, 0))
        for section in range(i, j):
            mine = sections_a[section][1]
            other = sections_b[k + section - i][1] if k + section - i < l else []
            for first, last, _, _ in _changes(mine, other):
                found.update((section, p) for p in range(first, last) or [max(first - 1, 0)])
        if i < j and l - k > j - i:
            found.add((j - 1, len(sections_a[j - 1][1]) - 1))
    return sorted(found)


def fingerprint_udf() -> Callable[..., Column]:
    """Column function of :func:`merkle_fingerprint`."""

    @F.arrow_udf("string")
    def fingerprint(texts):
        import pyarrow as pa

        return pa.array((merkle_fingerprint(t.as_py()) for t in texts), pa.string())

    return fingerprint


def likeness_udf() -> Callable[..., Column]:
    """Column function of :func:`likeness`; null where either fingerprint is."""

    @F.arrow_udf("double")
    def like(left, right):
        import pyarrow as pa

        pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
        return pa.array((None if a is None or b is None else likeness(a, b) for a, b in pairs), pa.float64())

    return like


def document_fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with its texts' fingerprints in column ``to`` (replaced if there is one)."""
    return docs.withColumn(to, fingerprint_udf()(text))
