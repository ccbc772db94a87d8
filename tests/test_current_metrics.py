import random

import pyarrow.parquet as pq
import pytest

from indimart.operators.reshape_sql import CURRENT_METRICS_SQL
from indimart.plans import ingest_jobs, stream_jobs
from indimart.storage import read_table
from indimart.streaming import ingest
from indimart.streaming.current import COLUMNS, CurrentMetrics, start_current_stream
from tests.oracle import _key, assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_streamed_table_matches_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(stream_jobs.stream_report_ingest_late_files(spark, tables_dir), tables_dir, CURRENT_METRICS_SQL)


def test_any_order_split_and_replay_give_the_same_rows(spark, tmp_path):
    # Made-up files of few groups and months, so that most rows are superseded.
    rng, files = random.Random(7), {}
    for file_id in range(12):
        received = f"2020-01-{rng.randrange(1, 9):02d} 00:00:00"
        keys = {(rng.choice(["SMP", "SCM"]), 2019, rng.randrange(1, 4), rng.choice("AB")) for _ in range(4)}
        files[file_id] = [(k[0], file_id, *k[1:], *[rng.choice([None, 1.5]) for _ in range(12)], received) for k in keys]
    expected = {}
    for row in sorted((r for own in files.values() for r in own), key=lambda r: (r[-1], r[1])):
        expected[row[0], *row[2:5]] = row[:-1]
    types = ["string", "long", "int", "int", "string", *["double"] * 12, "string"]
    schema = ", ".join(f"{c} {t}" for c, t in zip([*COLUMNS, "received_at"], types, strict=True))
    for attempt in range(3):
        order, table = rng.sample(range(12), 12), CurrentMetrics(spark, str(tmp_path / str(attempt)))
        cuts = [0, *sorted(rng.sample(range(1, 12), attempt + 1)), 12]
        for epoch, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            part = spark.createDataFrame([r for f in order[start:end] for r in files[f]], schema)
            for _ in range(1 + (epoch == 1)):  # the second micro-batch is replayed
                table.merge(part.withColumn("received_at", part["received_at"].cast("timestamp_ntz")), epoch)
        assert sorted(map(tuple, table.read().collect()), key=_key) == sorted(expected.values(), key=_key)


def test_restarted_stream_goes_on(spark, sf001, tmp_path):
    files = pq.read_table(f"{sf001}/report_files.parquet")
    (tmp_path / "landing").mkdir()
    table, rows = CurrentMetrics(spark, str(tmp_path / "current")), read_table(spark, sf001, "report_rows")
    for part in (files.slice(2), files.slice(0, 2)):  # earlier files come later
        pq.write_table(part, tmp_path / "landing" / f"{part.num_rows}.parquet")
        arrivals = ingest.file_arrivals(spark, str(tmp_path / "landing"))
        start_current_stream(arrivals, rows, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert_same_rows(table.read(), sf001, CURRENT_METRICS_SQL)
    assert table.read().count() <= ingest_jobs.transform_report(spark, sf001).count()
