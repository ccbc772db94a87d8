"""Drops lines that many documents share, with counts kept in levelled sorted runs.

A line's key is the line without surrounding ASCII white space, in ASCII lower
case. ``LineRuns`` stores how many documents have each key in sorted runs. Each
batch of documents is anti-joined with the keys that the runs already know to be
frequent and adds the rest as a run of its own. When a level is full, its runs
are merged into one run of the next level, so a key is rewritten only as often as
there are levels.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from indimart.llm.text import as_bytes, text_key
from indimart.storage import save

WHITE = b" \t\n\x0b\x0c\r"


@F.arrow_udf(ArrayType(BinaryType()))
def line_keys(texts: pa.Array) -> pa.Array:
    """A 128-bit digest of each line's key, in order; null for lines without one."""
    digest = xxhash.xxh3_128_digest
    rows = [
        [digest(line) if (line := raw.strip(WHITE)) else None for raw in text.lower().split(b"\n")]
        for text in as_bytes(texts)
    ]
    return pa.array(rows, pa.list_(pa.binary()))


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions; null positions drop nothing."""
    rows = []
    for text, places in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        if places:
            gone = set(places)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        rows.append(text)
    return pa.array(rows, pa.string())


class LineRuns:
    """Document counts by line key, in sorted runs on levels of growing size."""

    def __init__(self, frequent_from: int, runs_per_level: int = 3) -> None:
        self.frequent_from, self.runs_per_level = frequent_from, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def totals(self) -> DataFrame | None:
        return self._merged([run for level in self.levels for run in level])

    def frequent(self) -> DataFrame | None:
        """The keys counted in at least ``frequent_from`` documents."""
        totals = self.totals()
        return totals and totals.filter(F.col("n_docs") >= self.frequent_from).select("line")

    def add(self, counts: DataFrame) -> None:
        """Add a batch of ``line`` and ``n_docs``; keys already frequent need no more counting."""
        known = self.frequent()
        if known is not None:
            counts = counts.join(known, "line", "left_anti")
        self._store(0, counts)

    def _store(self, level: int, counts: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(save(counts.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(runs) == self.runs_per_level:
            self.levels[level] = []
            self._store(level + 1, self._merged(runs))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame | None:
        if not runs:
            return None
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("line").agg(F.sum("n_docs").alias("n_docs"))


def drop_shared_lines(
    docs: DataFrame, text: str = "text", min_docs: int = 10, batches: int = 4
) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` documents.

    The text column holds the lines that stay, joined by line feeds. A struct
    column ``lines`` is added with ``total`` (before dropping) and ``dropped``.
    Blank lines have no key and always stay. A null text stays null and counts as
    one blank line. Repeated rows count as separate documents. All other columns
    are kept as they are; an existing column ``lines`` is replaced.
    """
    keys = docs.select(text_key(text).alias("text_key"), line_keys(text).alias("lines"))
    keys = save(keys, "line-keys")
    runs = LineRuns(min_docs)
    batch = F.pmod(F.xxhash64("text_key"), F.lit(batches))
    for i in range(batches):
        lines = keys.filter(batch == i).select(F.explode(F.array_distinct("lines")).alias("line"))
        runs.add(lines.filter("line IS NOT NULL").groupBy("line").agg(F.count("*").alias("n_docs")))
    dropped = (
        keys.dropDuplicates(["text_key"])
        .select("text_key", F.posexplode("lines").alias("place", "line"))
        .join(runs.frequent(), "line", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_list("place").alias("places"))
    )
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(
        dropped, text_key(F.col(f"doc.{text}")) == dropped["text_key"], "left"
    )
    whole = F.col(f"doc.{text}")
    n_lines = F.coalesce(F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    counted = F.struct(
        n_lines.cast("long").alias("total"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("dropped"),
    )
    kept = without_lines(whole, "places").alias(text)
    columns = [kept if c == text else F.col(f"doc.{c}") for c in docs.columns if c != "lines"]
    return joined.select(*columns, counted.alias("lines"))
