"""Group lookup where each incoming name is a case-insensitive pattern.

Semantics (those of a row-at-a-time loader): names are taken in
first-arrival order; each name is a pattern (``_`` one character, ``%`` any
run, everything else literal and case-insensitive) matched against the
members that exist at that moment -- the given ones plus those created by
earlier names. One match reuses it, several are ambiguous, none creates a
member spelled as the name with the next id.

Rebuilt as set operations:

* A name without wildcards matches exactly the members equal to it after
  lower-casing, and no member created from a wildcard name can be equal to
  it, so these names resolve with equi-joins: the first of each lower-cased
  name is created when no given member matches, later ones reuse it.
* A name with wildcards finds the texts it matches through an index on their
  first or last letters and length. Whether such a name is created
  can depend on earlier wildcard names being created; that dependency is
  resolved in rounds -- each round decides every name whose earlier
  wildcard candidates are all decided -- so the work stays distributed and
  the number of rounds is the length of the longest dependency chain.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.functions.sequence import number_rows
from indimart.operators.escaped_patterns import matches
from indimart.spec import GROUP_NAME_MAX


def pattern_group_upsert(
    loadable: DataFrame, dim_group: DataFrame, stage_dir: str
) -> DataFrame:
    """Resolve the distinct group names of ``loadable`` pattern-wise.

    Returns ``grupo_economico, arrival_order, outcome, id_grupo_economico``
    with outcome ``too_long``, ``matched``, ``ambiguous`` or ``created``.
    ``stage_dir`` holds the per-round state.
    """
    first = loadable.groupBy("grupo_economico").agg(F.min(F.struct("arrival_rank", "ano", "mes")).alias("_f"))
    first = _stage(first.select("_f.*", "grupo_economico"), f"{stage_dir}/first")
    names = number_rows(first, ["arrival_rank", "ano", "mes", "grupo_economico"], "arrival_order").select(
        "grupo_economico",
        "arrival_order",
        (F.length("grupo_economico") > GROUP_NAME_MAX).alias("too_long"),
        F.col("grupo_economico").rlike("[_%]").alias("wild"),
        F.lower("grupo_economico").alias("key"),
    )
    names = _stage(names, f"{stage_dir}/names")
    given = dim_group.select(
        F.col("id_grupo_economico").alias("member_id"),
        F.lower("nome_grupo_economico").alias("key"),
    )
    last_id = dim_group.agg(F.max("id_grupo_economico")).first()[0] or 0

    # Names without wildcards: equality on the lower-cased name.
    plain = names.where(~F.col("too_long") & ~F.col("wild"))
    given_keys = given.groupBy("key").agg(
        F.count(F.lit(1)).alias("given_n"), F.min("member_id").alias("given_id")
    )
    plain = plain.join(given_keys, "key", "left").withColumn(
        "given_n", F.coalesce("given_n", F.lit(0))
    )
    key_first = plain.where(F.col("given_n") == 0).groupBy("key").agg(
        F.min("arrival_order").alias("key_first")
    )
    plain = plain.join(key_first, "key", "left").withColumn(
        "outcome",
        F.when(F.col("given_n") >= 2, F.lit("ambiguous"))
        .when(F.col("given_n") == 1, F.lit("matched"))
        .when(F.col("arrival_order") == F.col("key_first"), F.lit("created"))
        .otherwise(F.lit("matched")),
    )
    plain = _stage(plain, f"{stage_dir}/plain")
    created_plain = plain.where(F.col("outcome") == "created").select(
        "key", F.col("arrival_order").alias("member_order")
    )

    # Names with wildcards: the texts that each matches, then whose texts these are.
    wild = names.where(~F.col("too_long") & F.col("wild")).select("arrival_order", "key")
    texts = names.where(~F.col("too_long")).select("key").union(given.select("key")).distinct()
    pairs = matches(wild.withColumnRenamed("key", "pattern"), texts).withColumnRenamed("arrival_order", "i")
    pairs = _stage(pairs, f"{stage_dir}/pairs")
    static_plain = pairs.join(created_plain, "key").where(F.col("member_order") < F.col("i"))
    static = pairs.join(given, "key").select("i").unionByName(static_plain.select("i")).groupBy("i").agg(
        F.count("*").alias("static_n")
    )
    edges = _stage(
        pairs.join(wild.withColumnRenamed("arrival_order", "j"), "key").where(F.col("j") < F.col("i")).select("i", "j"),
        f"{stage_dir}/edges",
    )
    state = _stage(
        wild.select(F.col("arrival_order").alias("i")).join(static, "i", "left").select(
            "i",
            F.coalesce("static_n", F.lit(0)).alias("static_n"),
            F.lit(None).cast("string").alias("outcome"),
        ),
        f"{stage_dir}/state-0",
    )
    for r in count(1):
        open_ = state.where(F.col("outcome").isNull())
        if open_.limit(1).count() == 0:
            break
        waiting = edges.join(open_.select(F.col("i").alias("j")), "j").select("i").distinct()
        ready = open_.join(waiting, "i", "left_anti")
        created_before = edges.join(
            state.where(F.col("outcome") == "created").select(F.col("i").alias("j")), "j"
        ).groupBy("i").agg(F.count(F.lit(1)).alias("dyn_n"))
        total = F.col("static_n") + F.coalesce("dyn_n", F.lit(0))
        decided = ready.join(created_before, "i", "left").select(
            "i",
            "static_n",
            F.when(total >= 2, F.lit("ambiguous"))
            .when(total == 1, F.lit("matched"))
            .otherwise(F.lit("created"))
            .alias("outcome"),
        )
        state = _stage(
            state.join(decided.select("i"), "i", "left_anti").unionByName(decided),
            f"{stage_dir}/state-{r}",
        )

    # Ids: created names in arrival order after the largest given id.
    outcomes = (
        names.select("grupo_economico", "arrival_order", "too_long")
        .join(plain.select("arrival_order", F.col("outcome").alias("_po")), "arrival_order", "left")
        .join(state.select(F.col("i").alias("arrival_order"), F.col("outcome").alias("_wo")), "arrival_order", "left")
        .withColumn(
            "outcome",
            F.when(F.col("too_long"), F.lit("too_long")).otherwise(F.coalesce("_po", "_wo")),
        )
        .select("grupo_economico", "arrival_order", "outcome")
    )
    outcomes = _stage(outcomes, f"{stage_dir}/outcomes")
    created = number_rows(
        outcomes.where(F.col("outcome") == "created"), ["arrival_order"], "id_grupo_economico",
        start=last_id + 1,
    ).select("arrival_order", "id_grupo_economico")
    created = _stage(created, f"{stage_dir}/created")

    # The member a matched name reuses: a given member, or an earlier name
    # that was created.
    members = given.select("key", "member_id", F.lit(0).alias("member_order")).unionByName(
        outcomes.join(created, "arrival_order").select(
            F.lower("grupo_economico").alias("key"),
            F.col("id_grupo_economico").alias("member_id"),
            F.col("arrival_order").alias("member_order"),
        )
    )
    matched = outcomes.where(F.col("outcome") == "matched")
    own = matched.where(~F.col("grupo_economico").rlike("[_%]")).select("arrival_order", F.lower("grupo_economico").alias("key"))
    found = matched.select("arrival_order").join(pairs.withColumnRenamed("i", "arrival_order"), "arrival_order")
    reused = own.unionByName(found).join(members, "key").where(F.col("member_order") < F.col("arrival_order"))
    ids = reused.groupBy("arrival_order").agg(F.min("member_id").alias("_reused"))
    return (
        outcomes.join(created, "arrival_order", "left")
        .join(ids, "arrival_order", "left")
        .select(
            "grupo_economico",
            "arrival_order",
            "outcome",
            F.coalesce("id_grupo_economico", "_reused").alias("id_grupo_economico"),
        )
    )


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
