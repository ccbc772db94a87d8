"""What a load would add to the stored facts, told before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.operators.dimensions import name_key
from indimart.spec import FACT_KEYS, METRICS


def fact_outlook(stored: DataFrame, planned: DataFrame) -> DataFrame:
    """Per ``arrival_rank`` of the ``planned`` facts: how many repeat, contradict or extend the facts before them.

    A fact is judged against ``stored`` and the planned facts of lower rank. It is one of
    ``repetidos`` if one of them equals it in all keys and metrics (nulls are
    equal), of ``divergentes`` if one has only its keys, and else of ``novos``. ``fatos`` counts all.

    Stored facts take rank 0. A fact repeats if an equal one has a lower rank, and else
    contradicts if one with its keys has. All facts with the same keys meet once, in one
    shuffle: at most one from each file, and the stored ones.
    """
    columns = [*FACT_KEYS, *METRICS]
    both = stored.select(*columns, F.lit(0).cast("long").alias("arrival_rank")).unionByName(
        planned.select(*columns, F.col("arrival_rank").cast("long"))
    )
    later = lambda alike: F.col("arrival_rank") > F.min("arrival_rank").over(Window.partitionBy(*alike))
    judged = both.repartition(*FACT_KEYS).select(
        "arrival_rank", later(columns).alias("repeats"), later(FACT_KEYS).alias("known")
    )
    return judged.where("arrival_rank > 0").groupBy("arrival_rank").agg(
        F.count("*").alias("fatos"),
        F.count_if("repeats").alias("repetidos"),
        F.count_if(F.expr("known AND NOT repeats")).alias("divergentes"),
        F.count_if(F.expr("NOT known")).alias("novos"),
    )


def new_groups_by_file(loadable: DataFrame, new_groups: DataFrame) -> DataFrame:
    """Per ``arrival_rank``: ``grupos_novos``, the new members whose name arrives first in that file."""
    arrivals = loadable.groupBy(name_key(F.col("grupo_economico")).alias("name_key")).agg(
        F.min("arrival_rank").alias("arrival_rank")
    )
    names = new_groups.select(name_key(F.col("nome_grupo_economico")).alias("name_key"))
    return arrivals.join(names, "name_key").groupBy("arrival_rank").agg(F.count("*").alias("grupos_novos"))
