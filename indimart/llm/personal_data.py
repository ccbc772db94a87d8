"""Finds personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual notations. A character-level tagger finds others, such
as phone numbers without a plus sign or spelled-out e-mail addresses. It learns from
windows of the corpus, labelled by the patterns, in some of which made-up data is
written in other ways. What it finds must still be possible as a value.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.llm.span_tagger import WINDOW, SpanTagger, symbols

KINDS = ("email", "ip", "card", "phone")

#: What follows the sign of an address, and the patterns of the other kinds.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Every span holds one of these, so the tagger skips windows without any.
MARK = re.compile(r"[0-9@]|[(\[{]\s?at\s?[)\]}]|\bdot\b", re.IGNORECASE)
SPELLED = re.compile(r"\S.*?(?:@|\bat\b).*?(?:\.|\bdot\b).*\S", re.IGNORECASE | re.DOTALL)
#: Windows overlap by half, so a span of up to half a window lies whole in one.
STRIDE = WINDOW // 2
WINDOWS_AT_ONCE = 512


class Span(NamedTuple):
    """A piece of a text, in code points; the end is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in the check digit that card numbers have."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def possible(kind: str, text: str, card: tuple[int, int] = (16, 19), phone: tuple[int, int] = (8, 15)) -> bool:
    """Whether a span's digits can be a value of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    least, most = card if kind == "card" else phone
    return least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits))


def addresses(text: str) -> Iterator[Span]:
    """E-mail addresses from left to right, each found from its sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield Span("email", start, end)
        at = text.find("@", max(at + 1, end))


def patterned(text: str, checked: bool = True) -> list[Span]:
    """The spans of the fixed patterns, by kind and then start; all that look alike if not ``checked``."""
    found = list(addresses(text))
    for kind, pattern in NUMBERS.items():
        spans = (Span(kind, *m.span()) for m in pattern.finditer(text))
        found += [s for s in spans if not checked or possible(kind, text[s.start : s.end])]
    return found


def _made_up(rng: random.Random, kind: str) -> str:
    """Invented personal data in one of many notations."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("aeiounrstlmdkbgp", k=rng.randrange(2, 9)))
    if kind == "email":
        at = rng.choice(["@", " @ ", "(at)", " (at) ", "[at]", " [at] ", " at "])
        dot = rng.choice([" dot ", " (dot) ", "[dot]"]) if at == " at " else rng.choice([".", ".", " dot ", "(dot)", " [dot] "])
        if at == "@":
            dot = rng.choice([".", " dot ", "(dot)"])
        name = rng.choice([".", "_", ""]).join(word() for _ in range(rng.randrange(1, 3)))
        return name + at + dot.join([word() for _ in range(rng.randrange(1, 3))] + [rng.choice(["com", "org", "net", "de", "fr", "es"])])
    if kind == "ip":
        return rng.choice([".", ".", " . ", "[.]", "(.)", ","]).join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        number = rng.choice("3456") + digits(14)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return rng.choice(["", " ", "-", ".", "/", "  "]).join(number[i : i + 4] for i in range(0, 16, 4))
    area, first, last, gap = digits(3), digits(3), digits(4), rng.choice([" ", "-", "."])
    return rng.choice([
        f"+{rng.randrange(1, 99)} ({area}) {first}-{last}", f"+{rng.randrange(1, 99)}{gap}{area}{gap}{first}{gap}{last}",
        f"({area}) {first}-{last}", f"({area}){first}{gap}{last}", f"{area}{gap}{first}{gap}{last}",
        f"1{gap}{area}{gap}{first}{gap}{last}", f"00{rng.randrange(10, 99)} {area} {first}{last}", f"0{area}/{first}{last}",
    ])


def labelled_windows(windows: Iterable[str], copies: int = 3, seed: int = 0) -> tuple[list[str], list[list[Span]]]:
    """Windows with their spans: each as it is, and ``copies`` times with made-up data between two words."""
    rng, texts, spans = random.Random(seed), [], []
    for window in windows:
        texts.append(window)
        spans.append(patterned(window, checked=False))
        for _ in range(copies):
            words = re.split("( )", window[: WINDOW - 10])
            at = rng.randrange(0, len(words) + 1, 2) if len(words) > 1 else 0
            before, after = "".join(words[:at]), "".join(words[at:])
            kind = rng.choice(KINDS)
            value = _made_up(rng, kind)
            before = before[max(0, len(before) + len(value) - WINDOW + 1) :]
            start = len(before)
            texts.append((before + value + " " + after)[:WINDOW])
            own = Span(kind, start, start + len(value))
            around = [s for s in patterned(texts[-1], checked=False) if s.end < own.start or s.start > own.end]
            spans.append([*around, own])
    return texts, spans


def train(texts: list[str], spans: list[list[Span]], **options) -> SpanTagger:
    """Learn from texts of up to WINDOW characters and their labelled spans."""
    tags = np.zeros((len(texts), WINDOW), np.int64)
    for row, own in zip(tags, spans, strict=True):
        for kind, start, end in own:
            row[start:end] = KINDS.index(kind) + 1
    tagger = SpanTagger(len(KINDS) + 1)
    if texts:
        tagger.fit(symbols(texts), tags, **options)
    return tagger


def training_windows(docs: DataFrame, text: str = "text", most: int = 3000) -> list[str]:
    """At most ``most`` different windows of about ``most`` documents, up to half of them with marks.

    Documents and windows are chosen by their hash.
    """
    docs = docs.select(F.col(text).alias("text")).filter("text <> ''")
    share = most / max(1, docs.count())
    docs = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share * 1_000_003)
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(WINDOW))
    window = F.explode(F.transform(starts, lambda i: F.substr("text", i, F.lit(WINDOW))))
    windows = docs.select(window.alias("window")).distinct()
    marked = F.rlike("window", F.lit("[0-9@]"))
    halves = [windows.filter(half).orderBy(F.xxhash64("window"), "window").limit(most // 2) for half in (marked, ~marked)]
    return [r.window for half in halves for r in half.collect()]


def _tagged(tagger: SpanTagger, texts: list[str]) -> Iterator[tuple[int, Span]]:
    """Spans of the tagger with their text's number; those cut off by a window's edge are left out."""
    places = []
    for i, text in enumerate(texts):
        last = max(0, -(-(len(text) - WINDOW) // STRIDE)) * STRIDE
        marked = {
            start
            for m in MARK.finditer(text)
            for start in (m.start() // STRIDE * STRIDE, (m.start() // STRIDE - 1) * STRIDE)
            if 0 <= start <= last
        }
        places += [(i, start) for start in sorted(marked)]
    for first in range(0, len(places), WINDOWS_AT_ONCE):
        chunk = places[first : first + WINDOWS_AT_ONCE]
        for (i, at), tags in zip(chunk, tagger.decode(symbols([texts[i][at : at + WINDOW] for i, at in chunk])), strict=True):
            edges = [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), WINDOW]
            for start, end in pairwise(edges):
                whole = (start > 0 or at == 0) and (end < WINDOW or at + WINDOW >= len(texts[i]))
                if tags[start] and whole:
                    yield i, Span(KINDS[tags[start] - 1], at + start, min(at + end, len(texts[i])))


def _trimmed(text: str, span: Span) -> Span:
    """The span without white space and marks around it."""
    piece = text[span.start : span.end]
    start = span.start + len(piece) - len(piece.lstrip(" \t\r\n.,;:!?-/"))
    return Span(span.kind, start, max(start, span.start + len(piece.rstrip(" \t\r\n.,;:!?-/("))))


def _credible(text: str, span: Span) -> bool:
    """Whether what the tagger found stands alone, is written as its kind can be and is possible."""
    piece = text[span.start : span.end]
    around = text[span.start - 1 : span.start] if span.start else "", text[span.end : span.end + 1]
    if not MARK.search(piece) or any(c.isalnum() for c in around):
        return False
    written = SPELLED.fullmatch(piece) if span.kind == "email" else not re.search(r"[^\W\d_]", piece)
    return bool(written) and possible(span.kind, piece, card=(13, 19))


def reconcile(base: list[Span], added: dict[Span, int]) -> list[Span]:
    """``base`` and the ``added`` spans that fit beside it, by kind and then start.

    Of added spans that overlap, those stay whose lengths, times the number of windows
    that agree on them, have the greatest sum over the whole text.
    """
    taken = sorted((s.start, s.end) for s in base)
    reach = list(accumulate((end for _, end in taken), max))
    free = []
    for span in added:
        before = np.searchsorted([start for start, _ in taken], span.end)
        if before == 0 or reach[before - 1] <= span.start:
            free.append(span)
    free.sort(key=lambda s: (s.end, s.start, s.kind))
    ends, best = [s.end for s in free], [(0, None, -1)]
    for i, span in enumerate(free):
        fits = int(np.searchsorted(ends[:i], span.start, side="right"))
        gain = best[fits][0] + (span.end - span.start) * added[span]
        best.append((gain, span, fits) if gain > best[-1][0] else (best[-1][0], None, i))
    kept, at = list(base), len(free)
    while at > 0:
        _, span, at = best[at]
        if span:
            kept.append(span)
    return sorted(kept, key=lambda s: (KINDS.index(s.kind), s.start))


def find_spans(texts: list[str], tagger: SpanTagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the spans of the patterns, and those together with what the tagger adds."""
    base = [patterned(text) for text in texts]
    added: list[dict[Span, int]] = [{} for _ in texts]
    for i, span in _tagged(tagger, texts):
        span = _trimmed(texts[i], span)
        if _credible(texts[i], span):
            added[i][span] = added[i].get(span, 0) + 1
    return [(own, reconcile(own, more)) for own, more in zip(base, added, strict=True)]


def personal_data(tagger: SpanTagger):
    """UDF from text to its spans: ``base``, found by the patterns, and ``spans``, all of them.

    Each is an array of ``kind``, ``start`` and ``end`` in code points, by kind and then
    start. A null text has none.
    """
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base: {span}, spans: {span}>")
    def of(texts: pa.Array) -> pa.Array:
        found = find_spans([text or "" for text in texts.to_pylist()], tagger)
        columns = [pa.array([[s._asdict() for s in x[i]] for x in found], kind) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["base", "spans"])

    return of
