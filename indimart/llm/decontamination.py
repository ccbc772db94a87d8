"""Finds benchmark passages in documents by winnowed fingerprints.

Words are runs of ASCII letters and digits and non-ASCII characters, compared
without regard to ASCII case. Every run of ``span`` benchmark words counts as a
passage; a benchmark text of fewer words is one passage as a whole.

Both sides keep the smallest hash of ``gram`` words in each sliding window that
covers ``span`` words, so a shared passage always has a fingerprint that both
sides kept. Fingerprints are joined, and each hit is extended word by word; it
counts if it grows to a whole passage. A bitmap of fixed size, filled from the
benchmark's fingerprints, lets most document fingerprints be left out before the
join; it never leaves out one that the benchmark has.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indimart.llm.text import Memo, as_bytes, text_key
from indimart.storage import save

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: log2 of the bits in the bitmap of benchmark fingerprints (8 MB).
FILTER_BITS = 26

_MARK = "struct<span: int, gram: bigint, at: int, before: array<bigint>, after: array<bigint>>"
_HASHES = Memo(xxhash.xxh64_intdigest)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of the text."""
    words = WORD.findall(text.lower())
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def winnow(hashes: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in a window of ``span`` words."""
    gram = min(gram, span)
    window = span - gram + 1
    windows = len(hashes) - span + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(hashes) - gram + 1
    grams = np.zeros(n, np.uint64)
    for i in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    smallest = grams[:windows]
    for i in range(1, window):
        smallest = np.minimum(smallest, grams[i : i + windows])
    padded = np.zeros(windows + 2 * (window - 1), np.uint64)
    padded[window - 1 : window - 1 + windows] = smallest
    highest = padded[:n]
    for i in range(1, window):
        highest = np.maximum(highest, padded[i : i + n])
    at = np.flatnonzero(grams == highest)
    return at, grams[at]


def _marks(hashes: np.ndarray, span: int, gram: int, bitmap: np.ndarray | None) -> list[dict]:
    at, grams = winnow(hashes, span, gram)
    if bitmap is not None and len(at):
        slot = grams >> np.uint64(64 - FILTER_BITS)
        known = (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
        at, grams = at[known == 1], grams[known == 1]
    if not len(at):
        return []
    gram = min(gram, span)
    more, signed = span - gram, hashes.view(np.int64)
    return [
        {
            "span": span,
            "gram": g,
            "at": i,
            "before": signed[max(0, i - more) : i][::-1].tolist(),
            "after": signed[i + gram : i + span].tolist(),
        }
        for i, g in zip(at.tolist(), grams.view(np.int64).tolist(), strict=True)
    ]


def _fingerprints(spans: list[int], gram: int, bitmap: np.ndarray | None):
    """UDF from text to its word count and marks; without ``spans``, as a benchmark text."""

    @F.arrow_udf(f"struct<n_words: bigint, marks: array<{_MARK}>>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            hashes = word_hashes(text)
            own = spans if bitmap is not None else [min(spans[0], len(hashes))]
            marks = [m for s in own if s for m in _marks(hashes, s, gram, bitmap)]
            rows.append({"n_words": len(hashes), "marks": marks})
        long, longs = pa.int64(), pa.list_(pa.int64())
        mark = pa.struct(
            [("span", pa.int32()), ("gram", long), ("at", pa.int32())]
            + [("before", longs), ("after", longs)]
        )
        return pa.array(rows, pa.struct([("n_words", long), ("marks", pa.list_(mark))]))

    return fingerprints


def _bitmap(marks: DataFrame) -> np.ndarray:
    """The bitmap of the fingerprints; at most 2 ** (FILTER_BITS - 6) words reach the driver."""
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 AS INT))")
    words = marks.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = words.toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _agreeing(ours: str, theirs: str, most: int) -> Column:
    """How many leading elements of two arrays are equal."""
    same = [F.coalesce(F.get(ours, F.lit(i)) == F.get(theirs, F.lit(i)), F.lit(False)) for i in range(most)]
    return F.coalesce(*[F.when(~x, i) for i, x in enumerate(same)], F.lit(most))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    span: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Benchmark passages in each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Returns for each row: its ``id``,
    ``n_words``, ``n_hit`` (words inside any passage), ``spans`` (merged hits as
    word positions ``start`` and ``end``, the end excluded) and ``item_ids`` (the
    distinct items with a passage here, unordered).

    Null and empty texts have no words and no hits. Repeated rows and null ids
    each get their own row. An item without words matches nothing, and one
    without an id makes hits but is not listed. Other columns are ignored.
    """
    items = benchmark.select("item_id", _fingerprints([span], gram, None)("text").alias("found"))
    items = save(items.select("item_id", F.inline("found.marks")), "benchmark-marks")
    spans = sorted(row.span for row in items.select("span").distinct().collect())
    found = _fingerprints(spans, gram, _bitmap(items))(text)
    rows = docs.select(F.col(id).alias("id"), found.alias("found"))
    rows = save(rows.withColumn("row", F.monotonically_increasing_id()), "document-marks")

    theirs = items.select(
        "span", "gram", "item_id", F.col("before").alias("item_before"), F.col("after").alias("item_after")
    )
    length = F.least(F.lit(gram), "span")
    hits = (
        rows.select("row", F.inline("found.marks"))
        .join(theirs, ["span", "gram"])
        .withColumn("left", _agreeing("before", "item_before", span - 1))
        .withColumn("right", _agreeing("after", "item_after", span - 1))
        .filter(F.col("left") + length + F.col("right") >= F.col("span"))
        .groupBy(
            "row",
            (F.col("at") - F.col("left")).alias("start"),
            (F.col("at") + length + F.col("right")).alias("end"),
        )
        .agg(F.collect_set("item_id").alias("items"))
    )
    before = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        hits.withColumn("reached", F.coalesce(reached, F.lit(0)))
        .withColumn("group", F.sum((F.col("start") > F.col("reached")).cast("int")).over(before))
        .groupBy("row", "group")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("part"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
        .groupBy("row")
        .agg(
            F.sum(F.col("part.end") - F.col("part.start")).alias("n_hit"),
            F.sort_array(F.collect_list("part")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("item_ids"),
        )
    )
    return rows.join(merged, "row", "left").select(
        F.col("id").alias(id),
        "found.n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.expr("array()")).alias("spans"),
        F.coalesce("item_ids", F.expr("array()")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    keyed = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    found = contamination(keyed, benchmark, id="key").filter("n_hit > 0").select("key").distinct()
    return docs.join(found, text_key(docs[text]) == found["key"], "left_anti")
