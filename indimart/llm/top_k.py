"""Exact nearest vectors by integer inner product, with pivot-table elimination.

For every vector its distances to a few pivots are computed once. For a query and
a candidate, the greatest difference of their distances to one pivot is a lower
bound of the distance between the two, and so gives an upper bound of their inner
product. Candidates near one pivot share a bound and are scored together, from the
highest bound down, until no bound reaches the k-th best score found.

Queries and candidates are each dealt out into blocks of bounded size, and every
pair of blocks is one task, so neither side has to fit anywhere as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.storage import save

RESULT = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, id: str, vector: str, scale: float) -> DataFrame:
    """``id`` and ``values``, the components as floor(scale * x), of all usable vectors."""
    usable = F.expr(f"NOT exists({vector}, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.size(vector) > 0).filter(usable).select(F.col(id).alias("id"), values.alias("values"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def pivot_distances(pivots: dict[int, np.ndarray]):
    """UDF from a vector to its distances to the pivots of its dimension."""

    @F.arrow_udf("array<double>")
    def distances(values: pa.Array) -> pa.Array:
        starts, lengths = values.offsets.to_numpy()[:-1], np.diff(values.offsets.to_numpy())
        flat = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
        apart = np.empty((len(values), max(map(len, pivots.values()))))
        counts = np.array([len(pivots[n]) for n in lengths.tolist()], np.int64)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            vectors = flat[starts[rows, None] + np.arange(length)]
            for i, pivot in enumerate(pivots[length]):
                apart[rows, i] = np.sqrt(((vectors - pivot) ** 2).sum(axis=1))
        kept = apart[np.arange(apart.shape[1]) < counts[:, None]]
        return pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()), pa.int32()), pa.array(kept))

    return distances


class Best:
    """The ``k`` best candidates found so far for each query; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int, kind: np.dtype) -> None:
        self.k = k
        self.scores = np.full((queries, k), -np.inf, kind)
        self.ids = np.zeros((queries, k), np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer the candidates ``ids`` with one line of ``scores`` for each query in ``rows``."""
        better = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[better], scores[better]
        if not len(rows):
            return
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        least = np.partition(scores, -self.k, axis=1)[:, -self.k]
        row, column = np.nonzero(scores >= least[:, None])
        scores, ids = scores[row, column], ids[row, column]
        order = np.lexsort((ids, -scores, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)  # lexsort leaves the rows in their order
        top = place < self.k
        self.scores[rows[row[top]], place[top]] = scores[order][top]
        self.ids[rows[row[top]], place[top]] = ids[order][top]


def group_bounds(near_q: np.ndarray, norm_q: np.ndarray, near_c: np.ndarray, norm_c: np.ndarray) -> np.ndarray:
    """For each query, an upper bound of its inner products with a group of candidates.

    ``near_q`` and ``near_c`` are distances to the pivots. A candidate is at least as far
    from a query as their distances to any one pivot differ.
    """
    nearest, farthest = near_c.min(axis=0), near_c.max(axis=0)
    apart = np.maximum(nearest - near_q, near_q - farthest).max(axis=1).clip(0)
    return (norm_q + norm_c.max() - apart**2) / 2 + 1e-9 * (norm_q + norm_c.max()) + 1e-6  # for rounding


def best_in_block(queries: dict, candidates: dict, k: int, step: int = 512) -> tuple[Best, int]:
    """The best candidates of each query, and how many scores were computed for that.

    Both sides have ``ids``, ``vectors`` and ``pivots``. Candidates near the same pivot form
    groups. Every query takes the groups from its highest bound down and stops at
    the first whose bound is below its k-th best score; queries that
    take the same group at the same time are scored in one matrix product.
    """
    q, c, ids = queries["vectors"], candidates["vectors"], candidates["ids"]
    norm_q, norm_c = (q * q).sum(axis=1).astype(float), (c * c).sum(axis=1).astype(float)
    near = candidates["pivots"]
    order = np.lexsort((near.min(axis=1), near.argmin(axis=1)))
    groups = [order[i : i + step] for i in range(0, len(order), step)]
    bounds = np.stack([group_bounds(queries["pivots"], norm_q, near[g], norm_c[g]) for g in groups], axis=1)
    turns = np.argsort(-bounds, axis=1, kind="stable")
    best, scored = Best(len(q), k, q.dtype), 0
    active = np.arange(len(q))
    for turn in turns.T:
        active = active[bounds[active, turn[active]] >= best.scores[active, -1].astype(float)]
        for number in np.unique(turn[active]).tolist():
            rows, group = active[turn[active] == number], groups[number]
            scores = q[rows] @ c[group].T
            scores[queries["ids"][rows, None] == ids[group]] = -np.inf
            best.add(rows, scores, ids[group])
            scored += scores.size
    return best, scored


def _side(table: pa.Table, kind: type) -> dict:
    vectors = _matrix(table["values"]).astype(kind)
    return {"ids": table["id"].to_numpy(), "vectors": vectors, "pivots": _matrix(table["pivots"])}


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns = [[], [], []]
        if queries.num_rows and candidates.num_rows:
            most = [float(abs(_matrix(side["values"]).astype(float)).max()) for side in (queries, candidates)]
            exact = most[0] * most[1] * queries["size"][0].as_py() < 2**53
            kind = np.float64 if exact else object  # object: Python's integers of any size
            queries = _side(queries, kind)
            best, _ = best_in_block(queries, _side(candidates, kind), k)
            row, place = np.nonzero(best.scores != -np.inf)
            columns = [queries["ids"][row], best.ids[row, place], best.scores[row, place].astype(np.int64)]
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    return search


def nearest(
    vectors: DataFrame,
    is_query: str,
    k: int = 20,
    id: str = "vec_id",
    vector: str = "embedding",
    scale: float = 64.0,
    n_pivots: int = 32,
    query_block: int = 8192,
    candidate_block: int = 8192,
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    ``is_query`` is a condition on the integer column ``id``; rows that meet it are
    queries, and every row is a candidate for all queries but its own. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the
    smaller id. Vectors that are null or empty or hold a null or non-finite
    component, and rows without an id, take no part. Only vectors of equal length
    are compared. Of rows that repeat an id, the one
    with the smallest components takes part, compared from the first on.
    """
    table = quantized(vectors, id, vector, scale).dropna(subset=["id"])
    table = table.groupBy("id").agg(F.min("values").alias("values"))
    table = save(table.withColumn("size", F.size("values")), "vectors")
    sizes = [(r["size"], r["n"]) for r in table.groupBy("size").agg(F.count("*").alias("n")).collect()]
    pivots = {
        size: np.array([r["values"] for r in table.filter(F.col("size") == size).orderBy(F.xxhash64("id")).limit(n_pivots).collect()], float)
        for size, _ in sizes
    }
    table = save(table.withColumn("pivots", pivot_distances(pivots)("values")), "pivot-table")
    queries = table.filter(F.expr(is_query.replace(id, "id")))
    most = max([n for _, n in sizes], default=0)
    query_blocks = -(-max(1, queries.count()) // query_block)
    candidate_blocks = -(-max(1, most) // candidate_block)
    own_query, own_candidate = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (query_blocks, candidate_blocks))
    numbers = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (query_blocks, candidate_blocks)]
    queries = queries.select("*", own_query.alias("q"), numbers[1].alias("c")).groupBy("size", "q", "c")
    candidates = table.select("*", own_candidate.alias("c"), numbers[0].alias("q")).groupBy("size", "q", "c")
    found = queries.cogroup(candidates).applyInArrow(_search(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
