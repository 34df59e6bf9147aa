"""Secret scan: keyword automaton first, anchored patterns only at its hits, checksums last.

An Aho-Corasick automaton reads every text once for the words and prefixes a
secret begins with.  A second automaton reads the same text with each byte
replaced by its class, so a long run of hex digits is a keyword too.  Only
where an automaton stops does a regular expression run, anchored at the hit.
Tokens whose format embeds a checksum are reported only if it is right.

All patterns are ASCII, so the scan works on UTF-8 bytes and turns the few
offsets it finds into code points at the end.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in report order; the last two are tokens with an embedded checksum.
KINDS = ("assign", "access", "hex", "github", "npm")
PATTERN_KINDS = KINDS[:3]
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKSUM_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_CLASS = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))


def _automaton(words: tuple[str, ...], kind: str, found: ahocorasick.Automaton | None = None) -> ahocorasick.Automaton:
    found = found or ahocorasick.Automaton()
    for word in words:
        found.add_word(word, (kind, len(word)))
    return found


def keyword_automatons() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """Automatons over the lower-cased text and over its byte classes."""
    words = _automaton(ASSIGN_WORDS, "assign")
    _automaton(("akia",), "access", words)
    _automaton(CHECKSUM_PREFIXES, "checked", words)
    runs = _automaton(("x" * MIN_HEX,), "hex")
    words.make_automaton()
    runs.make_automaton()
    return words, runs


def checksum(body: str) -> str:
    """The six base-62 digits that close a token: the CRC-32 of its body."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _match(kind: str, text: str, at: int) -> tuple[str, int, bool] | None:
    """(kind, end, keep) of the pattern anchored at ``at``; a failing match still uses up its characters."""
    if kind == "assign" and (m := ASSIGN.match(text, at)):
        return "assign", m.end(), len(m[1]) >= MIN_ASSIGNED
    if kind == "access" and (m := ACCESS.match(text, at)):
        return "access", m.end(), m.end() - at >= MIN_ACCESS
    if kind == "hex" and (m := HEX.match(text, at)):
        return "hex", m.end(), True
    if kind == "checked" and (m := CHECKED.match(text, at)):
        return ("npm" if text.startswith("npm", at) else "github"), m.end(), checksum(m[1]) == m[2]
    return None


def scan(text: str | None, words: ahocorasick.Automaton, runs: ahocorasick.Automaton) -> list[dict]:
    """Every secret in ``text`` as kind and code-point span, by start and then kind."""
    if not text:
        return []
    raw = text.encode("utf-8")
    plain, used, found = None, dict.fromkeys(KINDS + ("checked",), 0), []
    for automaton, view in ((words, raw.lower()), (runs, raw.translate(HEX_CLASS))):
        for last, (kind, length) in automaton.iter(view.decode("latin-1")):
            at = last - length + 1
            if at < used[kind]:
                continue
            plain = plain or raw.decode("latin-1")
            if match := _match(kind, plain, at):
                used[kind] = match[1]
                if match[2]:
                    found.append((at, KINDS.index(match[0]), match[1]))
    points = code_points(raw, {at for start, _, end in found for at in (start, end)})
    return [{"kind": KINDS[k], "start": points[a], "end": points[b]} for a, k, b in sorted(found)]


def code_points(raw: bytes, places: set[int]) -> dict[int, int]:
    """How many code points of UTF-8 text stand before each byte offset; the text is read once."""
    points, before, at = {}, 0, 0
    for place in sorted(places):
        before, at = before + len(raw[at:place].decode()), place
        points[place] = before
    return points


def secret_spans(text: Column) -> Column:
    """Secrets in a text column as ``array<struct<kind, start, end>>``.

    Offsets count code points; the end is exclusive.  A null or empty text
    gives an empty array.  Spans of different kinds may overlap, such as a hex
    digest assigned to a password.
    """

    @F.pandas_udf(SPAN_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, runs = keyword_automatons()
        for texts in batches:
            yield pd.Series([scan(t, words, runs) for t in texts], dtype=object)

    return spans(text)


def redacted(text: str, starts: Iterable[int], ends: Iterable[int], mark: str) -> str:
    """``text`` with ``mark`` in place of each span; spans are ordered by start, and overlapping ones count as one."""
    kept, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        if start >= at:
            kept += text[at:start], mark
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``mark``.

    ``spans`` must be ordered by start.  Overlapping spans are replaced once;
    a null text stays null.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends, strict=True)
        return pd.Series([t if t is None or s is None else redacted(t, s, e, mark) for t, s, e in rows], dtype=object)

    return cut(text, F.transform(spans, lambda span: span["start"]), F.transform(spans, lambda span: span["end"]))
