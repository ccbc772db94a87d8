"""Approximate dashboard aggregates that stay cheap on very large fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# standard error, and small sets are counted from an exact coupon list.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def groups_per_month(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Approximate distinct groups with facts per (id_servico, mes).

    Uses mergeable HLL sketches, so the per-task state is a fixed-size sketch
    whatever the number of groups, and the sketches of partial aggregates
    merge across the shuffle.
    """
    per_month = facts.groupBy("id_servico", "id_tempo").agg(
        F.hll_sketch_agg("id_grupo_economico", HLL_LG_K).alias("_sketch")
    )
    months = F.broadcast(dim_time.select("id_tempo", F.col("data_completa").alias("mes")))
    joined = per_month.join(months, "id_tempo")
    # Two month ids with one date only occur in a schema that breaks its
    # unique rule; merging sketches by date keeps the estimate per date.
    return joined.groupBy("id_servico", "mes").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("groups")
    )


def rate_quantiles(means: DataFrame, value: str = "ida_mensal_medio") -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of ``value`` per mes.

    Returned values are values of the month; ``groups`` is the exact count.
    """
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        means.groupBy("mes")
        .agg(F.count(value).alias("groups"), q.alias("_q"))
        .select(
            "mes",
            "groups",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )
