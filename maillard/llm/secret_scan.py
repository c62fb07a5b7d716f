"""Finding passwords, keys and tokens in texts, also below layers of encoding."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillard.llm.batches import use_small_batches

#: What counts as a secret: the pattern, the group that must be long enough, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Percent and backslash escapes.
ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}|\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: The next line of wrapped base64, which holds nothing else.
NEXT_LINE = re.compile(r"\r?\n[ \t>#*]*([A-Za-z0-9+/_-]++={0,2})(?![^\s\"'<\\])(?![ \t]+\S)")
#: ASCII characters in UTF-16, of either byte order.
WIDE = re.compile(rb"(?:[\x01-\x7f]\0){2,}|(?:\0[\x01-\x7f]){2,}")
HEX = set("0123456789abcdefABCDEF")
#: Unpacked data is searched in pieces of so many bytes, which overlap by so many.
PIECE, OVERLAP = 1 << 24, 1 << 16
SPANS = "array<struct<kind:string,start:int,end:int,depth:int>>"


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands openly in a text."""
    for kind, (pattern, group, least) in KINDS.items():
        if kind != "assign" or "=" in text or ":" in text:
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    yield kind, m.start(), m.end()


def _escaped(tail: list[str | int]) -> tuple[int, str | int] | None:
    """Length and meaning of the escape that a list of characters ends with, if any. A byte is a number."""
    for width, head, percent in ((3, ["%"], True), (4, ["\\", "x"], False), (6, ["\\", "u"], False)):
        digits = tail[-width:][len(head) :]
        if len(tail) >= width and tail[-width:][: len(head)] == head and all(d in HEX for d in digits):
            code = int("".join(digits), 16)
            return width, code if percent and code > 127 else chr(code)
    return None


def unescape(text: str) -> tuple[str, list[int], list[int]] | None:
    """Undo all escapes of a text in place, also escaped ones; None if it has none.

    Also gives where each character of the result begins and ends in the text. One pass
    suffices for any depth: a character that an escape stood for may complete another one.
    """
    if not ESCAPES.search(text):
        return None
    plain, begins, ends = [], [], []
    for k, c in enumerate(text):
        plain.append(c)
        begins.append(k)
        ends.append(k + 1)
        while plain[-1] in HEX and (found := _escaped(plain)):
            width, meaning = found
            begin = begins[-width]
            del plain[-width:], begins[-width:], ends[-width:]
            plain.append(meaning)
            begins.append(begin)
            ends.append(k + 1)
    parts, firsts, lasts = [], [], []
    for is_byte, group in groupby(range(len(plain)), lambda k: isinstance(plain[k], int)):
        group = list(group)
        chars = bytes(plain[k] for k in group).decode("utf-8", "surrogateescape") if is_byte else [plain[k] for k in group]
        at = group[0]
        for c in chars:
            invalid = is_byte and "\udc80" <= c <= "\udcff"
            width = len(c.encode()) if is_byte and not invalid else 1
            parts.append("\ufffd" if invalid else c)
            firsts.append(begins[at])
            lasts.append(ends[at + width - 1])
            at += width
    return "".join(parts), firsts, lasts


def _readable(data: bytes) -> str:
    return WIDE.sub(lambda m: m[0].replace(b"\0", b""), data).decode("utf-8", "replace")


def unpack(part: str) -> Iterator[str]:
    """Undo base64 and, below it, gzip or zlib.

    Whatever comes out is read as text, as secrets also stand between other bytes. Large data
    comes in pieces that overlap, so its size doesn't matter for memory.
    """
    part = part.rstrip("=").replace("-", "+").replace("_", "/")
    part = part[: len(part) - (len(part) % 4 == 1)]  # a single character left over holds no byte
    data = base64.b64decode(part + "=" * (-len(part) % 4))
    kept, unpacked, rest = b"", False, data
    while rest[:2] == b"\x1f\x8b" or (rest is data and data[:1] == b"\x78"):
        reader = zlib.decompressobj(wbits=47)  # either header
        try:
            while not reader.eof and (more := reader.decompress(rest, PIECE)):
                kept, unpacked, rest = kept + more, True, reader.unconsumed_tail
                if len(kept) >= PIECE:
                    yield _readable(kept)
                    kept = kept[len(kept) - OVERLAP - len(kept) % 2 :]
        except zlib.error:
            break  # a text that begins like compressed data
        rest = reader.unused_data
    yield _readable(kept if unpacked else data)


def passages(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and encoded form of every base64 passage of a text.

    Lines of equal length and the one after them are one passage. Each is also read alone, since
    values of equal length may stand below each other.
    """
    joined = 0
    for m in BASE64.finditer(text):
        yield m.start(), m.end(), m[0]
        if m.start() >= joined:
            lines, end = [m[0]], m.end()
            while len(lines[-1]) == len(m[0]) and lines[-1][-1] != "=" and (line := NEXT_LINE.match(text, end)) and len(line[1]) <= len(m[0]):
                lines.append(line[1])
                end = line.end()
            if len(lines) > 1:
                joined = end
                yield m.start(), end, "".join(lines)


def _inner(layer: str, place: Callable[[int, int], tuple[int, int]], depth: int) -> Iterator[tuple]:
    """The layers directly below one, each with its place in the text, decoded when they are asked for."""
    if plain := unescape(layer):
        inner, begins, ends = plain
        yield inner, lambda a, b: place(begins[a], ends[b - 1]), depth + 1
    for a, b, encoded in passages(layer):
        span = place(a, b)
        for inner in unpack(encoded):
            yield inner, lambda a, b, span=span: span, depth + 1


def find_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and depth of all secrets, by start.

    Depth 0 is the text itself. Decoded layers go on a worklist and are searched and decoded in
    turn until nothing new comes out. Escapes, also escaped ones, are undone in the whole layer,
    and a secret found then has its own span in the text; one in base64 gets the span of the
    encoded passage. A layer that was already read at its place isn't followed again.
    """
    found, seen = {}, set()
    work = [iter([(text, lambda a, b: (a, b), 0)])]
    while work:
        layer, place, depth = next(work[-1], (None, None, None))
        if layer is None:
            work.pop()
            continue
        key = (*place(0, len(layer)), len(layer), hash(layer)) if layer else None
        if key is None or key in seen:
            continue
        seen.add(key)
        for kind, a, b in matches(layer):
            key = (kind, *place(a, b))
            found[key] = min(depth, found.get(key, depth))
        work.append(_inner(layer, place, depth))
    order = list(KINDS)
    return sorted(((*k, depth) for k, depth in found.items()), key=lambda x: (x[1], order.index(x[0]), x[2]))


def secret_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([[dict(zip(("kind", "start", "end", "depth"), x, strict=True)) for x in find_spans(t)] for t in batch], dtype=object)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add the column secrets: kind, start, end (exclusive) and depth of every secret in the
    text, in code points and by start. Kinds are assign (a value given to a password or key),
    access (cloud access keys) and hex (long hexadecimal strings). Null and empty texts have none. Rows are neither merged nor dropped; an existing
    column secrets is replaced."""
    use_small_batches(docs.sparkSession)
    return docs.withColumn("secrets", F.pandas_udf(secret_spans, SPANS)(F.coalesce("text", F.lit(""))))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: str) -> str:
    parts, at = [], 0
    for _, start, end, _ in find_spans(text):
        if start >= at:
            parts += [text[at:start], "[REDACTED]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact, na_action="ignore")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by [REDACTED]; null texts stay null."""
    use_small_batches(docs.sparkSession)
    return docs.withColumn("text", F.pandas_udf(redacted, "string")("text"))
