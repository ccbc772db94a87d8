"""Scores toxicity with two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models predict each byte of the lower-cased text from the four before it. They
discount their own counts and share one backoff distribution, the number of
different contexts in which a byte has followed, so a rare expression is judged by
its parts and text unknown to both models counts for neither. What matters is the
difference of the two log-likelihoods per byte; as an insult can hide in a long
text, it is taken for the passages that favour the toxic model most. A logistic
function, fitted on texts that the models have not seen, turns it into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.llm.text import as_bytes
from indimart.storage import save

ORDER = 5
#: Lengths in bytes of the passages that are compared.
PASSAGES = (8, 16, 64)
#: log2 of the entries in the tables of log ratios by hashed gram and context.
TABLE_BITS = 22


def grams(text: bytes) -> np.ndarray:
    """Every run of ORDER bytes as an integer; the text is set between spaces."""
    data = np.frombuffer(b" " * (ORDER - 1) + text.lower() + b" ", np.uint8).astype(np.int64)
    found = data[: len(data) - ORDER + 1]
    for i in range(1, ORDER):
        found = (found << 8) | data[i : len(data) - ORDER + 1 + i]
    return found


def _slot(keys: np.ndarray) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Log ratios of the toxic to the ordinary model, and the weights of the final score."""

    seen: np.ndarray  # by gram; NaN where neither model has seen it
    unseen: np.ndarray  # by context, for grams that were not seen
    weights: np.ndarray

    def features(self, text: bytes) -> np.ndarray:
        found = grams(text)
        ratio = self.seen[_slot(found)]
        missing = np.flatnonzero(np.isnan(ratio))
        ratio[missing] = self.unseen[_slot(found[missing] >> 8)]
        sums = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
        best = [
            (sums[n:] - sums[:-n]).max() / n if len(ratio) > n else sums[-1] / n for n in PASSAGES
        ]
        return np.array([1.0, *best, np.log(len(found))])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        texts = as_bytes(batch["text"])
        for label in (0, 1):
            own = [grams(text) for text, toxic in zip(texts, labels, strict=True) if toxic == label]
            if own:
                found, n = np.unique(np.concatenate(own), return_counts=True)
                kind = np.full(len(found), label, np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, kind, n)], ["gram", "toxic", "n"])


def log_ratios(counts: DataFrame, discount: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Log ratios of the two models for seen grams and, for other grams, by context.

    ``counts`` has ``gram``, ``toxic`` and ``n``.
    """
    tail = 8 * (ORDER - 1)
    of = lambda label: F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("n"))), F.lit(0))
    table = counts.groupBy("gram").agg(of(0).alias("n0"), of(1).alias("n1"))
    table = table.withColumn("context", F.shiftright("gram", 8))
    table = save(table.withColumn("suffix", F.col("gram").bitwiseAND((1 << tail) - 1)), "gram-counts")
    after = table.groupBy("suffix").agg(F.count("*").alias("before"))
    total = after.groupBy(F.shiftright("suffix", 8).alias("short")).agg(F.sum("before").alias("total"))
    shared = after.withColumn("short", F.shiftright("suffix", 8)).join(total, "short")
    shared = shared.select("suffix", (F.col("before") / F.col("total")).alias("shared"))

    def backoff(n: str):
        share = discount * F.sum((F.col(n) > 0).cast("int")) / F.sum(n)
        return F.when(F.sum(n) > 0, share).otherwise(1.0)

    contexts = table.groupBy("context").agg(
        *[F.greatest(F.sum(n), F.lit(1)).alias(f"all_{n}") for n in ("n0", "n1")],
        *[backoff(n).alias(f"back_{n}") for n in ("n0", "n1")],
    )

    def chance(n: str):
        own = F.greatest(F.col(n) - discount, F.lit(0.0)) / F.col(f"all_{n}")
        return own + F.col(f"back_{n}") * F.col("shared")

    seen = table.join(contexts, "context").join(shared, "suffix")
    seen = seen.select(F.col("gram").alias("key"), F.log(chance("n1") / chance("n0")).alias("ratio"))
    unseen = contexts.select(F.col("context").alias("key"), F.log(F.col("back_n1") / F.col("back_n0")).alias("ratio"))
    return seen, unseen


def _table(ratios: DataFrame, empty: float) -> np.ndarray:
    rows = ratios.toArrow()
    table = np.full(1 << TABLE_BITS, empty, np.float32)
    table[_slot(rows["key"].to_numpy())] = rows["ratio"].to_numpy()
    return table


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with a small quadratic penalty, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) - penalty * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", max_docs: int = 20_000
) -> ToxicityModel:
    """Learn from ``labels``, which has ``id`` and ``toxic`` (0 or 1), and the texts of ``docs``.

    At most ``max_docs`` labelled documents are used, chosen by a hash of their id;
    a quarter of them fit the final score and the others the models. Rows with a
    null id or label are ignored. Without any labelled text every score is 0.5.
    """
    chosen = labels.select(id, "toxic").dropna().orderBy(F.xxhash64(id), id).limit(max_docs)
    labelled = docs.select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id)
    fold = F.pmod(F.xxhash64(F.lit(1), id), F.lit(4)).alias("fold")
    labelled = save(labelled.select("text", F.col("toxic").cast("int").alias("toxic"), fold), "labelled-texts")
    counts = labelled.filter("fold > 0").select("text", "toxic")
    seen, unseen = log_ratios(counts.mapInArrow(_count_grams, "gram long, toxic int, n long"))
    model = ToxicityModel(_table(seen, np.nan), _table(unseen, 0.0), np.zeros(len(PASSAGES) + 2))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(x) for x in as_bytes(texts)], pa.list_(pa.float64()))

    rows = labelled.filter("fold = 0").select("toxic", features("text").alias("x")).collect()
    if rows:
        x, y = np.array([r.x for r in rows]), np.array([r.toxic for r in rows], float)
        model.weights = fit_logistic(x, y)
    return model


def toxicity(model: ToxicityModel):
    """UDF from text to its score from 0 to 1; null and empty texts are scored as blank ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text) for text in as_bytes(texts)], pa.float64())

    return score
