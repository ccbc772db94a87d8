from indimart.plans import ingest_jobs, stream_jobs
from tests.oracle import _key


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_stream_ingest_equals_batch(spark, sf001):
    streamed = stream_jobs.stream_report_ingest(spark, sf001)
    batch = ingest_jobs.transform_report(spark, sf001)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from indimart.storage import read_table
    from indimart.streaming import ingest

    files = read_table(spark, sf001, "report_files")
    rows = read_table(spark, sf001, "report_rows")
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "tidy", "ckpt"))
    cut = sorted(r[0] for r in files.select("received_at").collect())[2]
    # The delivered files land in two parts; the stream is restarted between them.
    files.where(F.col("received_at") < cut).write.parquet(f"{landing}/part=1")
    ingest.start_tidy_stream(ingest.file_arrivals(spark, f"{landing}/*"), rows, out, ckpt).awaitTermination()
    first = ingest.read_tidy_stream_output(spark, out).count()
    files.where(F.col("received_at") >= cut).write.parquet(f"{landing}/part=2")
    ingest.start_tidy_stream(ingest.file_arrivals(spark, f"{landing}/*"), rows, out, ckpt).awaitTermination()
    streamed = ingest.read_tidy_stream_output(spark, out)
    batch = ingest_jobs.transform_report(spark, sf001)
    assert 0 < first < streamed.count()
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)
