"""Dimension maintenance and key resolution for the star schema.

Members are looked up and created as set operations over the distinct keys
of a load -- never row by row: distinct natural keys are anti-joined to the
existing members, new members are numbered after the largest existing id in
first-arrival order, and tidy rows get their ids through equi-joins on the
natural key. Existing members are never changed.

Inputs use the *loadable rows* frame: tidy rows of files that pass every
check, with ``arrival_rank`` and ``service`` of their file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indimart.functions.joins import bounded_side
from indimart.functions.sequence import number_rows
from indimart.spec import GROUP_NAME_MAX
from indimart.storage import save

ARRIVAL_KEYS = ["arrival_rank", "ano", "mes", "grupo_economico"]
#: Members up to which their names and ids are sent to every task, some hundred bytes each.
MAX_BROADCAST_MEMBERS = 1_000_000


def max_id(df: DataFrame, column: str) -> int:
    """Largest id of a table, 0 for an empty one (a single scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def name_key(col: Column) -> Column:
    """Natural key of a group name: its lower-cased text."""
    return F.lower(col)


# Time --------------------------------------------------------------------


def new_time_members(loadable: DataFrame, dim_time: DataFrame, next_id: int | None = None) -> DataFrame:
    """Months of the load missing from ``dim_time``, with the next ids in order
    of (arrival rank of the earliest file with the month, year, month).
    ``next_id`` defaults to the largest existing id plus one."""
    months = loadable.groupBy("ano", "mes").agg(F.min("arrival_rank").alias("first_rank"))
    new = months.join(dim_time.select("ano", "mes"), ["ano", "mes"], "left_anti")
    start = next_id if next_id is not None else max_id(dim_time, "id_tempo") + 1
    numbered = number_rows(new, ["first_rank", "ano", "mes"], "seq", start=start)
    return numbered.select(
        F.col("seq").alias("id_tempo"),
        F.col("ano").cast("int"),
        F.col("mes").cast("int"),
        F.make_date("ano", "mes", F.lit(1)).alias("data_completa"),
    )


# Groups ------------------------------------------------------------------


def given_group_keys(dim_group: DataFrame) -> DataFrame:
    """Per lower-cased name: number of existing members and the id when there
    is exactly one."""
    return (
        dim_group.groupBy(name_key(F.col("nome_grupo_economico")).alias("name_key"))
        .agg(F.count(F.lit(1)).alias("members"), F.min("id_grupo_economico").alias("id_grupo_economico"))
    )


def group_rejections(loadable: DataFrame, dim_group: DataFrame, group_count: int | None = None) -> DataFrame:
    """Loadable rows with a refusal ``reason``: ``too_long`` for names over the
    column's length, ``ambiguous`` when the name folds onto two or more
    existing members; null for rows that load. ``group_count`` bounds the members."""
    keys = _members_side(given_group_keys(dim_group).where("members > 1").select("name_key", "members"), group_count)
    return (
        loadable.withColumn("name_key", name_key(F.col("grupo_economico")))
        .join(keys, "name_key", "left")
        .withColumn(
            "reason",
            F.when(F.length("grupo_economico") > GROUP_NAME_MAX, F.lit("too_long")).when(
                F.col("members") >= 2, F.lit("ambiguous")
            ),
        )
        .drop("members")
    )


def new_group_members(loadable: DataFrame, dim_group: DataFrame, next_id: int | None = None) -> DataFrame:
    """Lower-cased names of the load matching no existing member: one new
    member each, spelled as first seen in (arrival rank, year, month, name)
    order and numbered after the largest id in that order.

    Each spelling is reduced to its first sighting, held in one number so that
    partial aggregates hash, and a group repeated on many rows is one row early.
    """
    month = (F.col("arrival_rank").cast("long") * 10_000 + F.col("ano")) * 100 + F.col("mes")
    names = loadable.where(F.length("grupo_economico") <= GROUP_NAME_MAX)
    names = names.groupBy("grupo_economico").agg(F.min(month).alias("_month")).select(
        name_key(F.col("grupo_economico")).alias("name_key"),
        F.struct(
            F.expr("_month div 1000000").alias("arrival_rank"),
            F.expr("_month div 100 % 10000").alias("ano"),
            F.expr("_month % 100").alias("mes"),
            "grupo_economico",
        ).alias("_first"),
    )
    first = names.groupBy("name_key").agg(F.min("_first").alias("_first"))
    existing = dim_group.select(name_key(F.col("nome_grupo_economico")).alias("name_key"))
    new = first.join(existing, "name_key", "left_anti").select("name_key", "_first.*")
    start = next_id if next_id is not None else max_id(dim_group, "id_grupo_economico") + 1
    numbered = number_rows(new, ARRIVAL_KEYS, "seq", start=start)
    return numbered.select(
        F.col("seq").alias("id_grupo_economico"),
        F.col("grupo_economico").alias("nome_grupo_economico"),
    )


def _members_side(members: DataFrame, count: int | None) -> DataFrame:
    return members if count is None else bounded_side(members, count, MAX_BROADCAST_MEMBERS)


def group_key_map(dim_group_after: DataFrame) -> DataFrame:
    """``name_key -> id_grupo_economico`` for keys held by exactly one member."""
    return (
        given_group_keys(dim_group_after)
        .where(F.col("members") == 1)
        .select("name_key", "id_grupo_economico")
    )


# Services ----------------------------------------------------------------


def _service_matches(codes: DataFrame, dim_service: DataFrame) -> DataFrame:
    # The service dimension holds one member per catalog code, a size bounded
    # by the catalog, so the substring match is a broadcast theta join.
    members = F.broadcast(dim_service.select("id_servico", "nome_servico"))
    cond = F.lower(F.col("nome_servico")).contains(F.lower(F.col("service")))
    return codes.join(members, cond, "inner")


def new_service_members(
    loaded_files: DataFrame, dim_service: DataFrame, next_id: int | None = None
) -> DataFrame:
    """Service codes of loaded files that no existing member's name contains
    (ignoring case), numbered after the largest id by first-file arrival."""
    codes = loaded_files.groupBy("service").agg(F.min("arrival_rank").alias("first_rank"))
    matched = _service_matches(codes, dim_service).select("service").distinct()
    new = codes.join(matched, "service", "left_anti")
    start = next_id if next_id is not None else max_id(dim_service, "id_servico") + 1
    numbered = number_rows(new, ["first_rank", "service"], "seq", start=start)
    return numbered.select(
        F.col("seq").alias("id_servico"), F.col("service").alias("nome_servico")
    )


def service_key_map(codes: DataFrame, dim_service_after: DataFrame) -> DataFrame:
    """``service -> id_servico``: the smallest id among members whose name
    contains the code, ignoring case."""
    return (
        _service_matches(codes.select("service").distinct(), dim_service_after)
        .groupBy("service")
        .agg(F.min("id_servico").alias("id_servico"))
    )


# Keys and ids ------------------------------------------------------------


def resolve_keys(
    accepted: DataFrame,
    dim_time_after: DataFrame,
    service_map: DataFrame,
    group_map: DataFrame,
    group_count: int | None = None,
) -> DataFrame:
    """Attach ``id_tempo``, ``id_servico`` and ``id_grupo_economico`` to
    accepted rows through equi-joins on the natural keys. ``group_count`` bounds ``group_map``."""
    months = F.broadcast(dim_time_after.select("ano", "mes", "id_tempo"))
    return (
        accepted.join(months, ["ano", "mes"])
        .join(F.broadcast(service_map), "service")
        .join(_members_side(group_map, group_count), "name_key")
    )


def surrogate_keys(resolved: DataFrame, last_id: int) -> DataFrame:
    """Number resolved rows in arrival order (file arrival rank, year, month,
    group name by code point) and give each ``id_fato`` = ``last_id`` (the
    largest existing id) plus that number. Independent of how the data is
    split.

    Rows are numbered within each month of a file, at most one for each group, and
    stored; running totals, one for each such month, then give the first number of each."""
    month = ["arrival_rank", "ano", "mes"]
    place = F.row_number().over(Window.partitionBy(*month).orderBy("grupo_economico"))
    placed = save(resolved.withColumn("_place", place), "numbered")
    months = save(placed.groupBy(*month).agg(F.count("*").alias("_n")), "numbered-months")
    files = months.groupBy("arrival_rank").agg(F.sum("_n").alias("_file"))
    # One row per file, so this window's single partition stays small.
    earlier_files = F.sum("_file").over(Window.orderBy("arrival_rank")) - F.col("_file")
    earlier_months = F.sum("_n").over(Window.partitionBy("arrival_rank").orderBy("ano", "mes")) - F.col("_n")
    starts = months.join(files.select("arrival_rank", earlier_files.alias("_files")), "arrival_rank").select(
        *month, (F.col("_files") + earlier_months).alias("_before")
    )
    numbered = placed.join(bounded_side(starts, months.count()), month)
    numbered = numbered.withColumn("seq", F.col("_before") + F.col("_place")).drop("_before", "_place")
    return numbered.withColumn("id_fato", F.col("seq") + F.lit(last_id))


def group_name_variants(loadable: DataFrame) -> DataFrame:
    """Lower-cased group names arriving in two or more exact spellings.

    Rows are first reduced to distinct (key, spelling) pairs with counts, so
    only the few spellings of a key -- not its rows -- are collected."""
    spellings = loadable.groupBy(
        name_key(F.col("grupo_economico")).alias("name_key"), "grupo_economico"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        spellings.groupBy("name_key")
        .agg(
            F.array_sort(F.collect_list("grupo_economico")).alias("spellings"),
            F.sum("_n").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )
