"""Token ids stored in ORC files, in the order of the document ids.

ORC packs the integers by run-length encoding, and its stripes can be read in
parallel. As rows are sorted by document id and every stripe has row indexes and a
Bloom filter on it, a look-up by id skips most stripes by their metadata alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indimart.llm.text import as_bytes
from indimart.llm.tokens import encoder

SCHEMA = "doc_id bigint, place bigint, n_tokens bigint, ids array<int>"


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> None:
    """Encode each text, end it with ``end_id`` and write the ids to new ORC files at ``path``.

    Rows with a null id come first; rows with equal ids follow one another in any
    order. A null text has the end id alone. ``place`` gives the order of all rows:
    its bits from 33 up number the part, the others the row in it.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()
        found = [encode(text) + end for text in as_bytes(texts)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        values = np.frombuffer(b"".join(found), "<i4")
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")  # spreads a common id over several parts
    rows = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    rows = rows.select("doc_id", F.monotonically_increasing_id().alias("place"), ids("text").alias("ids"))
    rows.select("doc_id", "place", F.size("ids").cast("long").alias("n_tokens"), "ids").write.option(
        "orc.bloom.filter.columns", "doc_id"
    ).option("orc.row.index.stride", 10_000).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; a filter on ``doc_id`` is answered from the files' metadata first."""
    return spark.read.schema(SCHEMA).orc(path)


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``: how many ids all rows before this one have."""
    part = F.shiftright("place", 33)
    totals = tokens.groupBy(part.alias("part")).agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    totals = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tokens.withColumn("part", part)
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(totals, "part")
        .withColumn("start", F.col("before") + F.col("inside"))
        .drop("part", "inside", "before")
    )


def ids_crc32():
    """UDF from ids to the crc32 of their little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def crc32(ids: pa.Array) -> pa.Array:
        ends = ids.offsets.to_numpy()
        data = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())

    return crc32
