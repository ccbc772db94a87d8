"""Builds the trie of conversation prefixes and what each shared prefix saves.

A node is a distinct sequence of first turns, from the textless root on; its members
are the conversations that start with it. Conversations are sorted by their turns and
cut at sampled splitters into shards. A node with members in several shards is a
prefix of a splitter, so the trie of the splitters' paths, the skeleton, is sent to
every task. Each shard finishes all other nodes in one pass over its sorted rows. For
skeleton nodes it gives its share, and the shares are summed.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.storage import save

#: Characters that name a turn within a path: 120 bits of a digest in base 64.
STEP = 20
#: Member ids of a skeleton node that travel in one row.
ENDS_PER_ROW = 10_000
ROOT = 0

NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
#: Besides a node's columns: its own and its parent's number in the skeleton, and listed members.
_SHARD_COLUMNS = f"node int, parent int, shard int, place long, ends string, {NODE_COLUMNS}"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Per ``conv_id``: its turns in order as ``steps``, each with a ``key`` and its ``words``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn comes first;
    equal ones are ordered by role and text. A null role or text counts as empty. Rows
    without a conversation are ignored.
    """
    said = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    step = F.struct(
        place.alias("place"),
        F.base64(F.substring(digest, 1, STEP * 6 // 8)).alias("key"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    steps = F.array_sort(F.collect_list("step"))
    return (
        said.select("conv_id", step.alias("step"))
        .groupBy("conv_id")
        .agg(F.transform(steps, lambda s: F.struct(s["key"], s["words"])).alias("steps"))
    )


@dataclass
class Skeleton:
    """The trie of the splitters' paths; nodes are numbered so that parents come first."""

    splitters: list[tuple[str, int]] = field(default_factory=list)
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)
    #: By number: the parent's number, the depth and the words of the last turn.
    nodes: list[tuple[int, int, int]] = field(default_factory=lambda: [(-1, 0, 0)])

    def add(self, path: str, conv_id: int, words: list[int]) -> None:
        self.splitters.append((path, conv_id))
        at = ROOT
        for depth, count in enumerate(words, 1):
            step = (at, path[(depth - 1) * STEP : depth * STEP])
            if step not in self.numbers:
                self.numbers[step] = len(self.nodes)
                self.nodes.append((at, depth, count))
            at = self.numbers[step]


def split(paths: DataFrame, shards: int, sample_per_shard: int = 20) -> Skeleton:
    """Splitters that cut ``paths`` into about ``shards`` equal shards, from a bounded sample."""
    share = min(1.0, sample_per_shard * shards / max(1, paths.count()))
    sample = sorted((r.path, r.conv_id, r.words) for r in paths.sample(share, seed=1).collect())
    skeleton = Skeleton()
    for i in sorted({len(sample) * k // shards for k in range(1, shards)}):
        if i < len(sample):
            skeleton.add(*sample[i])
    return skeleton


@dataclass
class _Open:
    """A node whose members are being read."""

    node: int | None
    depth: int
    words: int
    first: int | None = None
    n_convs: int = 0
    n_children: int = 0
    leaves: int = 0
    saved: int = 0
    finished: list[tuple] = field(default_factory=list)
    listed: list[str] = field(default_factory=list)
    n_rows: int = 0
    digest: hashlib._Hash | None = None


def _scan_shard(shard: int, rows: Iterable[tuple[str, int, list[int]]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``_SHARD_COLUMNS`` for the sorted conversations of one shard."""

    def listed(top: _Open) -> tuple:
        row = (top.node, None, shard, top.n_rows, ",".join(top.listed), *[None] * 8)
        top.n_rows, top.listed = top.n_rows + 1, []
        return row

    def close(top: _Open, above: _Open | None) -> Iterator[tuple]:
        if above:
            above.n_convs += top.n_convs
            above.first = top.first if above.first is None else min(above.first, top.first)
        if top.node is not None:
            if top.listed:
                yield listed(top)
            sums = (top.first, top.depth, None, top.n_convs, top.n_children, top.leaves, top.saved, None)
            yield (top.node, None, shard, None, None, *sums)
            return
        top.leaves = top.leaves or 1
        top.saved += (top.n_convs - 1) * top.words
        above.n_children += 1
        above.leaves += top.leaves
        above.saved += top.saved
        for depth, first, *sums in top.finished:
            yield (None, None, shard, None, None, first, depth, top.first, *sums)
        ends = (top.digest or hashlib.sha256()).hexdigest()
        sums = (top.n_convs, top.n_children, top.leaves, top.saved, ends)
        if above.node is None:  # its smallest member is not known yet
            above.finished.append((top.depth, top.first, *sums))
        else:
            yield (None, above.node, shard, None, None, top.first, top.depth, None, *sums)

    stack, before = [_Open(ROOT, 0, 0)], ""
    for path, conv_id, words in rows:
        same = min(len(before), len(path)) // STEP
        if before[: same * STEP] != path[: same * STEP]:
            same = next(i for i in range(same) if before[i * STEP : (i + 1) * STEP] != path[i * STEP : (i + 1) * STEP])
        while len(stack) > same + 1:
            top = stack.pop()
            yield from close(top, stack[-1])
        for i in range(same, len(words)):
            step = (stack[-1].node, path[i * STEP : (i + 1) * STEP])
            stack.append(_Open(skeleton.numbers.get(step), i + 1, words[i]))
        top, before = stack[-1], path
        top.n_convs += 1
        top.first = conv_id if top.first is None else min(top.first, conv_id)
        if top.node is not None:
            top.listed.append(str(conv_id))
            if len(top.listed) == ENDS_PER_ROW:
                yield listed(top)
        elif top.digest is None:
            top.digest = hashlib.sha256(str(conv_id).encode())
        else:
            top.digest.update(f",{conv_id}".encode())
    while stack:
        top = stack.pop()
        yield from close(top, stack[-1] if stack else None)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield _batch(waiting, schema)
            waiting = []
    if waiting:
        yield _batch(waiting, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's member ids, which come sorted and in pieces."""
    schema = pa.schema([("node", pa.int32()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        for at, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if at == node:
                digest.update(f",{ends}".encode())
                continue
            if digest:
                yield _batch([(node, digest.hexdigest())], schema)
            node, digest = at, hashlib.sha256(ends.encode())
    if digest:
        yield _batch([(node, digest.hexdigest())], schema)


def _finish_skeleton(skeleton: Skeleton, sums: dict[int, tuple]) -> list[tuple]:
    """Rows of the skeleton's nodes from the summed shares of the shards."""
    children, leaves, saved = ([0] * len(skeleton.nodes) for _ in range(3))
    rows = []
    for node in range(len(skeleton.nodes) - 1, -1, -1):  # children before their parents
        parent, depth, words = skeleton.nodes[node]
        first, n_convs, n_children, n_leaves, own_saved = sums[node]
        children[node] += n_children
        leaves[node] = leaves[node] + n_leaves or 1
        saved[node] += own_saved + (n_convs - 1) * words
        above = None
        if parent >= 0:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            above = sums[parent][0]
        rows.append((node, first, depth, above, n_convs, children[node], leaves[node], saved[node]))
    return rows


def prefix_trie(sequences: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per node of the trie of ``sequences``, which has ``conv_id`` and ``steps``.

    ``conv_id`` is unique and not null; ``steps`` are as ``turn_sequences`` gives them.
    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, the parent's
    smallest member (null for the root); ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the childless nodes below or at it; ``saved_tokens``, the words that
    need no second reading when members share their prefixes, summed over the nodes
    below and at it; ``ends_sha256``, a digest of the sorted, comma-joined ids of the
    members that end here. Without conversations there are no nodes.

    ``shards`` is the number of ranges; by default one for each core or for each 200,000
    conversations, whichever gives more. The skeleton has at most ``shards`` paths.
    """
    spark = sequences.sparkSession
    paths = save(
        sequences.select(
            F.array_join(F.transform("steps", lambda s: s["key"]), "").alias("path"),
            "conv_id",
            F.transform("steps", lambda s: s["words"]).alias("words"),
        ),
        "conversation-paths",
    )
    shards = shards or max(spark.sparkContext.defaultParallelism, paths.count() // 200_000)
    skeleton = split(paths, shards)
    sent = spark.sparkContext.broadcast(skeleton)

    @F.arrow_udf("int")
    def shard_of(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        rows = zip(path.to_pylist(), conv_id.to_pylist(), strict=True)
        return pa.array([bisect_right(sent.value.splitters, row) for row in rows], pa.int32())

    schema = pa.schema(
        [
            (name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[kind])
            for name, kind in (x.split() for x in _SHARD_COLUMNS.split(", "))
        ]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*[batch[c].to_pylist() for c in ("shard", "path", "conv_id", "words")], strict=True)

        def nodes() -> Iterator[tuple]:
            for shard, own in groupby(rows(), key=itemgetter(0)):
                yield from _scan_shard(shard, (row[1:] for row in own), sent.value)

        return _batches(nodes(), schema)

    cut = paths.withColumn("shard", shard_of("path", "conv_id"))
    ordered = cut.repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
    found = save(ordered.mapInArrow(scan, _SHARD_COLUMNS), "trie-nodes")

    shares = found.filter("node IS NOT NULL AND ends IS NULL").groupBy("node")
    sums = shares.agg(F.min("conv_id"), *[F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    totals = {node: tuple(rest) for node, *rest in sums.collect()}
    rows = _finish_skeleton(skeleton, totals) if totals else []
    spanning = spark.createDataFrame(rows, "node int, " + NODE_COLUMNS.rpartition(",")[0])
    listed = found.filter("ends IS NOT NULL").select("node", "shard", "place", "ends")
    listed = listed.repartition("node").sortWithinPartitions("node", "shard", "place")
    ends = listed.mapInArrow(_digest_lists, "node int, ends_sha256 string")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    top = spanning.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))

    above = spanning.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    finished = found.filter("node IS NULL").join(F.broadcast(above), "parent", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    names = [c.split()[0] for c in NODE_COLUMNS.split(", ")]
    return finished.select(*names).unionByName(top.select(*names))
