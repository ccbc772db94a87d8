"""Near duplicates by SimHash fingerprints, linked through BK-trees.

A BK-tree keys each node's children by their integer Hamming distance to the
node, so a search follows only edges within the radius of the query's distance.
The trees are sharded: two fingerprints that differ in at most two bits agree in
at least three of five bit ranges, so fingerprints are dealt out by every choice
of three ranges, and each shard gets a tree of its own, which its members search.
A shard's members agree in 38 bits or more, so even a large family of near copies
is spread over many small trees, and no tree is ever sent to all machines.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.llm.components import connected_components
from indimart.llm.text import as_bytes
from indimart.storage import save

_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)], strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_HASH, map(b" ".join, runs)), "<u8", max(1, len(words) - shingle + 1))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(shingle: int = 3):
    """UDF from text to its fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle) for text in as_bytes(texts)], pa.int64())

    return of


class BkForest:
    """One BK-tree for each shard; ``points`` are distinct within their ``shard``."""

    def __init__(self, points: np.ndarray, shard: np.ndarray) -> None:
        self.points = points
        first = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        at, waiting = self.root.copy(), np.flatnonzero(~first)
        keys, children = [], []
        while len(waiting):
            edge = at[waiting] * 65 + np.bitwise_count(points[waiting] ^ points[at[waiting]])
            found, place, which = np.unique(edge, return_index=True, return_inverse=True)
            child = waiting[place]
            keys.append(found)
            children.append(child)
            at[waiting] = child[which]
            waiting = waiting[at[waiting] != waiting]
        self.edge = np.concatenate(keys or [np.empty(0, np.int64)])
        order = np.argsort(self.edge)
        self.edge = self.edge[order]
        self.child = np.concatenate(children or [np.empty(0, np.int64)])[order]

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's index and an index within ``radius`` bits in its shard's tree."""
        query, node, pairs = queries, self.root[queries], []
        while len(query):
            apart = np.bitwise_count(self.points[query] ^ self.points[node]).astype(np.int64)
            near = apart <= radius
            pairs.append((query[near], node[near]))
            low = np.searchsorted(self.edge, node * 65 + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(apart + radius, 64), "right")
            many = high - low
            ends = np.cumsum(many)
            query = np.repeat(query, many)
            node = self.child[np.arange(len(query)) + np.repeat(low - ends + many, many)]
        return tuple(map(np.concatenate, zip(*pairs, strict=True)))


def link_shards(points: np.ndarray, shard: np.ndarray, radius: int, chunk: int = 20_000) -> np.ndarray:
    """For each point the index of a representative of all it is linked to in its shard."""
    forest = BkForest(points, shard)
    leader = np.arange(len(points))
    for start in range(0, len(points), chunk):
        a, b = forest.near(np.arange(start, min(start + chunk, len(points))), radius)
        while True:
            x, y = leader[a], leader[b]
            if (x == y).all():
                break
            np.minimum.at(leader, np.maximum(x, y), np.minimum(x, y))
            while (leader != leader[leader]).any():
                leader = leader[leader]
    return leader


def _links(radius: int):
    @F.arrow_udf("array<bigint>")
    def links(shards: pa.Array) -> pa.Array:
        """A representative for each fingerprint of each shard."""
        sizes = np.diff(shards.offsets.to_numpy())
        points = shards.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        leader = link_shards(points, np.repeat(np.arange(len(sizes)), sizes), radius)
        ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(points[leader].view(np.int64)))

    return links


def _masks(radius: int) -> list[int]:
    """Every choice of all but ``radius`` of ``radius + 3`` bit ranges, as signed masks."""
    cuts = [64 * i // (radius + 3) for i in range(radius + 4)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(ranges, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Group distinct ``fingerprint`` values that chains of near pairs connect.

    Returns ``fingerprint`` and ``component`` for every fingerprint that is linked
    to another one, that is, differs from it in at most ``radius`` bits.
    """
    shard = F.explode(
        F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v"))
                  for i, m in enumerate(_masks(radius))])
    )
    shards = (
        fingerprints.select("fingerprint", shard.alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    linked = shards.select("members", _links(radius)("members").alias("leaders"))
    edges = linked.select(F.explode(F.arrays_zip("members", "leaders")).alias("pair"))
    edges = edges.select(F.col("pair.members").alias("a"), F.col("pair.leaders").alias("b"))
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_components(rows: DataFrame, radius: int) -> DataFrame:
    """Add ``component``, a fingerprint naming each row's group."""
    linked = link_fingerprints(rows.select("fingerprint").distinct(), radius)
    return rows.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """The group of near duplicates of every row of ``docs``.

    Returns ``id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest id that a chain of fingerprints at most ``radius`` bits apart
    reaches. Null, empty and blank texts have fingerprint 0 and form one group.
    A group whose ids are all null has a null ``component_id``. Repeated rows each
    get their own row. Other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), simhash(shingle)(text).alias("fingerprint"))
    rows = save(rows, "fingerprints")
    least = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = save(_with_components(least, radius), "fingerprint-groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    The row with the smallest id stays; rows without an id give way to others.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), simhash(shingle)(text).alias("fingerprint"))
    rows = save(rows.withColumn("row", F.monotonically_increasing_id()), "fingerprinted")
    order = F.struct(F.col(f"doc.{id}").isNull().alias("no_id"), F.col(f"doc.{id}").alias("id"), "row")
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    first = _with_components(save(first, "first-of-fingerprint"), radius)
    first = first.groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
