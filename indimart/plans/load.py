"""Loading delivered report files into the star schema.

A load runs in three phases:

1. **Validate.** Every file gets a status from the pre-reshape checks and
   the decimal-overflow check; a failing file contributes nothing.
2. **Plan.** The delivery's rows are stored once (their lineage -- scans, pivot,
   casts -- is the expensive part), new members are derived with anti joins
   and numbered after the committed high-water marks, rows are resolved to
   keys with equi-joins, and fact ids are assigned in arrival order. The
   increment is checked against the schema rules; violations stop the load
   before anything is written.
3. **Write and commit.** The batch's members, facts and quarantined rows
   are written to the batch partition of each table, then the per-file log
   rows commit the batch (see :mod:`indimart.sinks.mart`).

Files are taken in arrival order, optionally a chunk of files per batch.
Since every batch starts from the committed state and batches commit in
arrival order, ids are the same whether the files load in one batch, in
several, or across restarts. A restart with the same ``run_id`` skips the
files that run already committed; a new ``run_id`` loads everything again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indimart.functions.joins import bounded_side
from indimart.operators import dimensions as dims
from indimart.operators.facts import check_constraints
from indimart.plans.delivery import Delivery
from indimart.sinks.mart import BATCH, DELIVERED, FACT_SOURCE, LOG, REJECTED, RETIRED, Mart
from indimart.spec import DIM_GROUP, DIM_SERVICE, DIM_TIME, FACT, FACT_COLUMNS
from indimart.storage import new_work_dir, save

STATUS_COLUMNS = ["file_id", "status", "reason", "facts_written", "rows_rejected"]


class LoadValidationError(RuntimeError):
    """A planned load would break the star schema's rules."""


def file_statuses(delivery: Delivery, fixed: DataFrame | None = None) -> DataFrame:
    """Per file: ``file_id, service, arrival_rank, status, reason`` where status
    is ``failed`` (with the first failed check), ``empty`` or ``loaded``.
    ``fixed`` is the delivery's tidy rows in fixed-point types, if staged."""
    fixed = fixed if fixed is not None else delivery.fixed
    per_file = fixed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_tidy"), F.max(F.col("overflow").cast("int")).alias("_ovf")
    )
    joined = delivery.checks.join(per_file, "file_id", "left")
    reason = F.coalesce(
        F.col("reason"), F.when(F.col("_ovf") == 1, F.lit("decimal_overflow"))
    )
    return joined.select(
        "file_id",
        "service",
        "arrival_rank",
        F.when(reason.isNotNull(), F.lit("failed"))
        .when(F.col("_tidy").isNull(), F.lit("empty"))
        .otherwise(F.lit("loaded"))
        .alias("status"),
        reason.alias("reason"),
    )


def loadable_rows(fixed: DataFrame, statuses: DataFrame, file_count: int | None = None) -> DataFrame:
    """Tidy rows in fixed-point types (``fixed``) of the files that load, with
    the file's ``arrival_rank`` and ``service``. ``file_count`` bounds the
    statuses (one row per file)."""
    fixed = fixed.drop("overflow")
    loaded = statuses.where(F.col("status") == "loaded").select("file_id", "arrival_rank", "service")
    if file_count is not None:
        loaded = bounded_side(loaded, file_count)
    return fixed.join(loaded, "file_id")


@dataclass
class LoadPlan:
    """Everything one batch writes, before writing it."""

    statuses: DataFrame
    loadable: DataFrame
    new_time: DataFrame
    new_service: DataFrame
    new_group: DataFrame
    dim_time: DataFrame
    dim_service: DataFrame
    dim_group: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    resolved: DataFrame
    facts: DataFrame

    def validate(self) -> DataFrame:
        """Rule violations of the dimensions after the load and of its new
        facts; the committed facts were checked when they were written."""
        return check_constraints(self.dim_time, self.dim_service, self.dim_group, self.facts.select(*FACT_COLUMNS))


def plan_load(
    mart: Mart,
    fixed: DataFrame,
    statuses: DataFrame,
    stage_dir: str,
) -> LoadPlan:
    """Plan one batch for the files in ``statuses`` against the committed
    state of ``mart``; ``fixed`` holds the tidy rows in fixed-point types.
    New members and rejected rows are staged under ``stage_dir``."""
    loadable = loadable_rows(fixed, statuses, statuses.count())
    marks = mart.high_water()
    dim_time = mart.read(DIM_TIME)
    dim_service = mart.read(DIM_SERVICE)
    dim_group = mart.read(DIM_GROUP)

    # New members are small (distinct keys of one load); staging them once
    # lets validation, the write and the log reuse the numbered rows.
    new_time = stage(
        dims.new_time_members(loadable, dim_time, marks["max_id_tempo"] + 1), f"{stage_dir}/new_time"
    )
    loaded_files = statuses.where(F.col("status") == "loaded").select("service", "arrival_rank")
    new_service = stage(
        dims.new_service_members(loaded_files, dim_service, marks["max_id_servico"] + 1),
        f"{stage_dir}/new_service",
    )
    new_group = stage(
        dims.new_group_members(loadable, dim_group, marks["max_id_grupo_economico"] + 1),
        f"{stage_dir}/new_group",
    )
    time_after = dim_time.unionByName(new_time)
    service_after = dim_service.unionByName(new_service)
    group_after = dim_group.unionByName(new_group)

    group_count = group_after.count()
    checked = dims.group_rejections(loadable, dim_group, group_count)
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = stage(
        checked.where(F.col("reason").isNotNull()).select(
            "file_id", "ano", "mes", "grupo_economico", "reason"
        ),
        f"{stage_dir}/rejected",
    )
    resolved = dims.resolve_keys(
        accepted,
        time_after,
        dims.service_key_map(loaded_files, service_after),
        dims.group_key_map(group_after),
        group_count,
    )
    facts = dims.surrogate_keys(resolved.drop("name_key", "service"), marks["max_id_fato"]).select(
        *FACT_COLUMNS, "file_id", "ano", "mes", "grupo_economico"
    )
    return LoadPlan(
        statuses=statuses,
        loadable=loadable,
        new_time=new_time,
        new_service=new_service,
        new_group=new_group,
        dim_time=time_after,
        dim_service=service_after,
        dim_group=group_after,
        accepted=accepted,
        rejected=rejected,
        resolved=resolved,
        facts=facts,
    )


def _log_rows(mart: Mart, batch: int, run_id: str, plan: LoadPlan) -> DataFrame:
    facts_per_file = plan.facts.groupBy("file_id").agg(F.count(F.lit(1)).alias("facts_written"))
    rejected_per_file = plan.rejected.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_rejected"))
    marks = mart.high_water()
    counts = {
        "max_id_tempo": plan.new_time.count(),
        "max_id_servico": plan.new_service.count(),
        "max_id_grupo_economico": plan.new_group.count(),
        "max_id_fato": plan.facts.count(),
    }
    loaded = F.col("status") == "loaded"
    return (
        plan.statuses.join(facts_per_file, "file_id", "left")
        .join(rejected_per_file, "file_id", "left")
        .select(
            F.lit(run_id).alias("run_id"),
            "file_id",
            "status",
            "reason",
            F.when(loaded, F.coalesce("facts_written", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("facts_written"),
            F.when(loaded, F.coalesce("rows_rejected", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_rejected"),
            *[F.lit(marks[k] + n).cast("long").alias(k) for k, n in counts.items()],
            F.lit(None).cast("string").alias("base_path"),
        )
    )


def retired_deliveries(mart: Mart, batch: int, delivered: DataFrame) -> DataFrame:
    """The deliveries whose facts give way to those of ``delivered``, the loaded files of ``batch``.

    A file replaces the last earlier one with the same path, whether of this batch or
    a committed one. There is one row per file, so a path delivered many times is sorted cheaply.
    """
    earlier = mart.read_with_batch(DELIVERED)
    both = earlier.unionByName(delivered.withColumn(BATCH, F.lit(batch).cast("long")))
    following = F.lead(BATCH).over(Window.partitionBy("path").orderBy(BATCH, "arrival_rank"))
    replaced = both.withColumn("_next", following).where(F.col("_next") == batch)
    return replaced.select("file_id", F.col(BATCH).alias("file_batch"))


def load_batch(
    mart: Mart,
    fixed: DataFrame,
    statuses: DataFrame,
    run_id: str,
    after_step: Callable[[str, int], None] | None = None,
    paths: DataFrame | None = None,
) -> int:
    """Plan, validate, write and commit one batch; returns its number.

    With ``paths`` (``file_id, path``) a file's facts replace those of its path's
    previous delivery in the same commit.
    """
    batch = mart.claim_batch()
    statuses = save(statuses, f"statuses-{batch}")
    plan = plan_load(mart, fixed, statuses, new_work_dir(mart.spark, f"stage-{batch}"))
    violations = save(plan.validate(), f"violations-{batch}")
    if not violations.isEmpty():
        raise LoadValidationError(
            f"{violations.count()} violations of the star schema, listed in "
            f"{violations.inputFiles()[0].rpartition('/')[0]}; the first is {violations.first().asDict()}"
        )
    staged = plan.facts
    tables = {
        DIM_TIME: plan.new_time,
        DIM_SERVICE: plan.new_service,
        DIM_GROUP: plan.new_group,
        FACT: staged,
        FACT_SOURCE: staged,
        REJECTED: plan.rejected,
    }
    if paths is not None:
        loaded = statuses.where(F.col("status") == "loaded").select("file_id", F.col("arrival_rank").cast("long"))
        delivered = save(loaded.join(paths, "file_id"), f"delivered-{batch}")
        tables |= {RETIRED: save(retired_deliveries(mart, batch, delivered), f"retired-{batch}"), DELIVERED: delivered}
    mart.write_batch(batch, tables)
    if after_step is not None:
        after_step("written", batch)
    mart.commit(batch, _log_rows(mart, batch, run_id, plan))
    if after_step is not None:
        after_step("committed", batch)
    return batch


def run_all_sources(
    mart: Mart,
    delivery: Delivery,
    run_id: str | None = None,
    files_per_batch: int | None = None,
    after_step: Callable[[str, int], None] | None = None,
    replace_republished: bool = False,
) -> str:
    """Load every delivered file into ``mart`` in arrival order.

    ``files_per_batch`` splits the files into consecutive arrival-rank ranges
    committed one after another (all in one batch when None); ``after_step``
    is called with ("written", batch) and ("committed", batch). Files already
    committed under ``run_id`` are skipped, so calling this again with the
    same ``run_id`` after an interruption completes the run exactly once.
    With ``replace_republished`` the facts of a loaded file replace those of the
    file loaded before it from the same path, if that too was loaded in this way.
    Returns the run id.
    """
    run_id = run_id or uuid.uuid4().hex
    fixed = delivery.stored if files_per_batch is None else delivery.stored_by_arrival
    statuses = save(file_statuses(delivery, fixed), "statuses")
    done = mart.read(LOG).where(F.col("run_id") == run_id).select("file_id")
    pending = statuses.join(done, "file_id", "left_anti")
    paths = delivery.files.select("file_id", "path") if replace_republished else None
    total = delivery.files.count()
    size = files_per_batch or max(total, 1)
    for chunk in range(math.ceil(total / size)):
        lo, hi = chunk * size + 1, (chunk + 1) * size
        part = pending.where(F.col("arrival_rank").between(lo, hi))
        if part.limit(1).count() == 0:
            continue
        rows = fixed if files_per_batch is None else rows_of_files(delivery, part)
        load_batch(mart, rows, part, run_id, after_step, paths)
    return run_id


def rows_of_files(delivery: Delivery, files: DataFrame) -> DataFrame:
    """The delivery's stored rows, read only from the parts that hold those of ``files``."""
    parts = files.join(delivery.arrival_parts, "file_id").select("arrival_part").distinct().collect()
    rows = delivery.stored_by_arrival
    return rows.where(F.col("arrival_part").isin([part for part, in parts])).drop("arrival_part")


def run_status(mart: Mart, run_id: str) -> DataFrame:
    """The per-file status rows of one run."""
    return mart.read(LOG).where(F.col("run_id") == run_id).select(*STATUS_COLUMNS)


def run_batches(mart: Mart, run_id: str) -> list[int]:
    """The batches committed by one run."""
    return [r[0] for r in mart.log().where(F.col("run_id") == run_id).select(BATCH).distinct().collect()]


def run_facts(mart: Mart, run_id: str, origin: Sequence[str] = ()) -> DataFrame:
    """Facts appended by one run, with the columns of ``origin`` (see ``indimart.sinks.mart.ORIGIN``)."""
    return mart.batch_rows(FACT, run_batches(mart, run_id), origin).select(*FACT_COLUMNS, *origin)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the work folder and read it back, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
