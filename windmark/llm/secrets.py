"""Finding credentials in texts, also where they are encoded, even several times over.

Every text is scanned for three kinds of secrets.  Then a worklist of layers begins:
percent and Unicode escapes, base64 runs and compressed data inside them are undone
one at a time, and each layer that comes out is scanned and unwrapped in turn, until
no new one turns up.  Layers seen before are not opened again, so data that unpacks to
itself ends too.  Whatever a layer reveals is reported at the place in the original
text that it came from.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.llm.common import DOCUMENT_COLUMNS, read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16
# Words without which no assignment can match, to pass over most texts quickly.
NAMES = ("passw", "secret", "token", "api_key", "apikey")

PERCENT = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|\\x[0-9A-Fa-f]{2}|&#x[0-9A-Fa-f]{1,6};|&#[0-9]{1,7};")
# An escape at the end of a text: its code in hexadecimal, or decimal in the last group.
LAST_ESCAPE = re.compile(r"(?:%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});)\Z")
LONGEST_ESCAPE, ESCAPE_ENDS = 10, frozenset("0123456789abcdefABCDEF;")
# The shortest secret, an assignment of eight characters, takes 14 bytes, and 19 characters in base64.
LEAST_ENCODED = 19
READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{14,}")
# Base64 may be wrapped, with line breaks that are real or, as in JSON, escaped, and indented.
BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])((?:[A-Za-z0-9+/_-]{19,}|[A-Za-z0-9+/_-]+(?=[\r\n\\]))"
                    rf"(?:{BREAK.pattern}[A-Za-z0-9+/_-]+)*)={{0,2}}")
STANDARD = str.maketrans("-_", "+/")
# How gzip and zlib data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# What unpacks to more than this becomes several layers, each of which repeats the end of the one before.
LAYER_BYTES, OVERLAP_BYTES = 64 << 20, 1 << 20
FED_BYTES, PART_BYTES = 16 << 10, 1 << 20
# Escapes nested deeper than this are undone all at once.
SINGLE_STEPS = 2

Span = tuple[int, int, str]


def scan(text: str) -> list[Span]:
    """``(start, end, kind)`` of every secret written out in ``text``, in code points."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


class Layer:
    """A text and, for layers that were unwrapped, where its characters came from.

    ``place`` turns a span of this text into one of the layer outside.  Unpacked layers
    keep their bytes in ``data``, as more compressed data may be among them.  ``steps``
    counts how many times in a row escapes have been undone.
    """

    def __init__(self, text: str, outside: Layer | None = None, place: Callable[[int, int], tuple[int, int]] | None = None,
                 data: bytes = b"", steps: int = 0):
        self.text, self.outside, self.place, self.data, self.steps = text, outside, place, data, steps

    def original(self, start: int, end: int) -> tuple[int, int]:
        """The span of the outermost text that ``start`` to ``end`` stems from."""
        layer = self
        while layer.outside is not None:
            start, end = layer.place(start, end)
            layer = layer.outside
        return start, end


def _unescaped(layer: Layer, escape: re.Pattern, decode: Callable[[str], str]) -> Layer | None:
    """The layer with all matches of ``escape`` decoded; None if there is none."""
    parts, starts, sources, at, size = [], [], [], 0, 0

    def add(text: str, start: int, end: int, literal: bool) -> None:
        nonlocal size
        if text:
            parts.append(text)
            starts.append(size)
            sources.append((start, end, literal))
            size += len(text)

    for match in escape.finditer(layer.text):
        add(layer.text[at:match.start()], at, match.start(), True)
        add(decode(match[0]), match.start(), match.end(), False)
        at = match.end()
    if not at:
        return None
    add(layer.text[at:], at, len(layer.text), True)

    def place(start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(starts, at) - 1 for at in (start, end - 1))
        (a, _, a_literal), (b, b_end, b_literal) = sources[first], sources[last]
        return a + (start - starts[first]) * a_literal, b + end - starts[last] if b_literal else b_end

    return Layer("".join(parts), layer, place, steps=layer.steps + 1)


def _settled(layer: Layer) -> Layer:
    """The layer with escapes decoded until none is left, in one pass.

    A character that comes out of an escape may complete another one with those before it.
    Characters beyond ASCII, which no secret holds, come out as replacement characters.
    """
    text, starts, ends = [], array("q"), array("q")
    for at, character in enumerate(layer.text):
        start = at
        while True:
            text.append(character)
            starts.append(start)
            ends.append(at + 1)
            tail = "".join(text[-LONGEST_ESCAPE:]) if character in ESCAPE_ENDS else ""
            match = LAST_ESCAPE.search(tail)
            if not match:
                break
            size, start = len(match[0]), starts[-len(match[0])]
            code = int(next(filter(None, match.groups()[:-1]), "0"), 16) if match[0][-1] != ";" or "x" in match[0] else int(match.groups()[-1])
            character = chr(code) if code < 0x80 else "\ufffd"
            del text[-size:], starts[-size:], ends[-size:]
    return Layer("".join(text), layer, lambda start, end: (starts[start], ends[end - 1]))


def _decode_percent(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")


def _decode_unicode(escape: str) -> str:
    if escape.startswith("\\u"):
        return bytes.fromhex(escape.replace("\\u", "")).decode("utf-16-be", "replace")
    hexadecimal = "x" in escape[:3]
    code = int(escape.strip("\\&#x;"), 16 if hexadecimal else 10)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def _inflated(data: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """Parts of what the compressed data from ``at`` on holds, each with the place up to which was read.

    Ends with the compressed data, or where ``data`` breaks off.  Damage raises an error.
    """
    unpack, waiting = zlib.decompressobj(47), b""
    while not unpack.eof:
        fed = waiting or data[at:at + FED_BYTES]
        at += 0 if waiting else len(fed)
        part, waiting = unpack.decompress(fed, PART_BYTES), unpack.unconsumed_tail
        if not fed and not part:
            return
        yield part, at - len(waiting) - len(unpack.unused_data)


def _joined(parts: Iterator[tuple[bytes, int]]) -> Iterator[bytes]:
    """The parts in pieces of at least LAYER_BYTES, but for the last, that overlap."""
    held, size, fresh = [], 0, False
    try:
        for part, _ in parts:
            held.append(part)
            size, fresh = size + len(part), True
            if size >= LAYER_BYTES:
                piece = b"".join(held)
                yield piece
                held, size, fresh = [piece[-OVERLAP_BYTES:]], OVERLAP_BYTES, False
    except zlib.error:
        pass
    if fresh:
        yield b"".join(held)


def _unpacked(data: bytes, layer: Layer, place: Callable[[int, int], tuple[int, int]]) -> Iterator[Layer]:
    """Layers for each piece of gzip or zlib data in ``data``, as far as it is undamaged."""
    at = 0
    while header := PACKED.search(data, at):
        start = end = header.start()
        at = start + 1
        try:
            # Where it ends must be known first, as everything in it is reported at the whole of it.
            for _, end in _inflated(data, start):
                pass
            at = max(at, end)
        except zlib.error:
            pass
        if end > start:
            for inner in _joined(_inflated(data, start)):
                yield Layer(inner.decode("latin-1"), layer, lambda *_, span=(start, end): place(*span), inner)


class _Run:
    """Base64 letters, on one line or several, and where they stand in the text around them."""

    def __init__(self, text: str, match: re.Match):
        self.end, self.firsts, self.offsets, lines, at, size = match.end(), [], [], [], match.start(), 0
        for start, after in [*(m.span() for m in BREAK.finditer(text, at, match.end(1))), (match.end(1), 0)]:
            self.firsts.append(size)
            self.offsets.append(at)
            lines.append(text[at:start])
            size, at = size + start - at, after
        self.letters = "".join(lines).translate(STANDARD)

    def decoded(self, skipped: int) -> bytes:
        """The bytes in the letters after the first ``skipped``."""
        count = len(self.letters) - skipped
        return base64.b64decode(self.letters[skipped:len(self.letters) - (count % 4 == 1)] + "=" * (-count % 4 % 3))

    def span(self, start: int, end: int, least: int, most: int) -> tuple[int, int]:
        """Where letters ``start`` to ``end`` stand, with those around them that belong to the same encoded text.

        That text lies between letters ``least`` and ``most``, and begins and ends at the
        run's ends, a line break, or a character that also separates words.
        """
        line = bisect_left(self.firsts, least)
        signs = [i + 1 for i in (self.letters.find(c, max(0, least - 1), start) for c in "+/") if i >= 0]
        start = min([start, *signs, *self.firsts[line:line + 1]])
        line = bisect_right(self.firsts, most) - 1
        signs = [self.letters.rfind(c, end, most + 1) for c in "+/"]
        end = len(self.letters) if most >= len(self.letters) else max(end, self.firsts[line], *signs)
        first, last = (bisect_right(self.firsts, at) - 1 for at in (start, end - 1))
        return (self.offsets[first] + start - self.firsts[first],
                self.end if end == len(self.letters) else self.offsets[last] + end - self.firsts[last])


def _encoded_runs(layer: Layer) -> Iterator[Layer]:
    """A layer for each way to read a base64 run that gives text or compressed data.

    Words or a path before the encoded text may have joined the run.  Four letters hold
    three bytes, so the text shows when up to three letters are skipped, whatever comes first.
    """
    for match in BASE64.finditer(layer.text):
        if match.end() - match.start() < LEAST_ENCODED:
            continue
        run = _Run(layer.text, match)
        for skipped in range(min(4, len(run.letters))):
            data = run.decoded(skipped)
            readable = [m.span() for m in READABLE.finditer(data)]
            if not readable and not PACKED.search(data):
                continue
            try:
                data.decode("utf-8")
                readable = [(0, len(data))]
            except UnicodeDecodeError:
                pass

            def place(start: int, end: int, run=run, skipped=skipped, size=len(data), readable=readable) -> tuple[int, int]:
                stretch = readable[max(0, bisect_right(readable, (start, len(run.letters))) - 1)] if readable else (start, end)
                least, most = stretch if stretch[0] <= start and end <= stretch[1] else (start, end)
                letter = lambda at, up: len(run.letters) if at == size else skipped + (at * 4 + 2 * up) // 3
                return run.span(letter(start, 0), letter(end, 1), letter(least, 0), letter(most, 1))

            for first, last in readable:
                yield Layer(data[first:last].decode("latin-1"), layer,
                            lambda start, end, first=first, place=place: place(first + start, first + end))
            yield from _unpacked(data, layer, place)


def _inner(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside ``layer``, one at a time, so that few are held at once."""
    yield from _encoded_runs(layer)
    yield from _unpacked(layer.data, layer, lambda *span: span)
    for signs, escape, decode in (("%",), PERCENT, _decode_percent), (("\\", "&#"), UNICODE, _decode_unicode):
        if any(sign in layer.text for sign in signs) and escape.search(layer.text):
            if layer.steps == SINGLE_STEPS:
                yield _settled(layer)
                return
            yield _unescaped(layer, escape, decode)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Secrets written out in ``text``, and all including those in encoded layers.

    Both lists are ordered by start, then kind as in ``KINDS``, then end.  A span found
    in several layers counts once.  A null text is empty.
    """
    root = Layer(text or "")
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    plain = sorted(scan(root.text), key=order)
    # The same content may stand at several places; at one place it is opened once.
    known = lambda layer: (blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), layer.original(0, len(layer.text)))
    spans, seen, work = set(plain), set(), [_inner(root)]
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
        elif new.text and new.text != root.text and (key := known(new)) not in seen:
            seen.add(key)
            spans.update((*new.original(start, end), kind) for start, end, kind in scan(new.text))
            work.append(_inner(new))
    return plain, sorted(spans, key=order)


def spans_udf() -> Callable[..., Column]:
    """Column function: text to ``struct(base, spans)``, arrays of ``struct(start, end, kind)``."""
    span = "array<struct<start: int, end: int, kind: string>>"

    @F.arrow_udf(f"struct<base: {span}, spans: {span}>")
    def secrets(texts):
        import pyarrow as pa

        entries = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        named = lambda found: [{"start": a, "end": b, "kind": kind} for a, b, kind in found]
        rows = ((named(base), named(spans)) for base, spans in (find_secrets(t.as_py()) for t in texts))
        return pa.array(({"base": base, "spans": spans} for base, spans in rows),
                        pa.struct([("base", entries), ("spans", entries)]))

    return secrets


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: plainly written secrets by kind, and the places of all that were found."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", spans_udf()("text").alias("s"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    count = lambda kind: F.size(F.filter("s.base", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("s.base").cast("binary"), 256).alias("base_sha256"),
                        joined("s.spans").alias("spans"))


def redact(text: str | None) -> str | None:
    """``text`` with every secret, and every encoded run that holds one, replaced by its kind."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted_documents(docs: DataFrame) -> DataFrame:
    """All documents, with secrets replaced in their texts and ``n_chars`` counted anew."""

    @F.arrow_udf("string")
    def redacted(texts):
        import pyarrow as pa

        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return (docs.select(*DOCUMENT_COLUMNS).withColumn("text", redacted("text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS))
