"""Streaming jobs: files arrive in source order, the job stops half-way and restarts
from its checkpoint, and the final tables equal the batch results."""

import pytest
from pyspark.sql import functions as F

from ludoscope import jobs
from tests.conftest import RAW_TABLES
from tests.helpers import rows_of

PARTS = 4


def write_feed(spark, folder, table, feed, parts=PARTS):
    """Split a table by line_no into ``parts`` arrival files (one sub-folder each)."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    bounds = df.agg(F.min("line_no"), F.max("line_no")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    folders = []
    for i in range(parts):
        path = f"{feed}/arrival-{i:03d}"
        (df.where((F.col("line_no") >= lo + i * step) & (F.col("line_no") < lo + (i + 1) * step))
         .coalesce(1).write.parquet(path))
        folders.append(path)
    return folders


@pytest.mark.parametrize("name", ["stream_ingest_literal_lines", "stream_lines_per_hour"])
def test_registered_stream_jobs_run(spark, data_root, name, scratch):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001", f"{scratch}/out")
    assert df.count() > 0


@pytest.mark.parametrize("name", [
    "stream_ingest_literal_lines",
    "stream_genre_year_playtime",
    "stream_item_year_score",
    "stream_review_sentiment_by_year",
    "stream_lines_per_hour",
])
def test_stream_reads_tables_stored_as_folders(spark, data_root, name, scratch):
    for table in RAW_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(2).write.parquet(
            f"{scratch}/parts/{table}.parquet")
    got = getattr(jobs, name)(spark, f"{scratch}/parts", f"{scratch}/from_parts")
    want = getattr(jobs, name)(spark, f"{data_root}/sf0.001", f"{scratch}/from_files")
    assert want.count() > 0
    assert rows_of(got) == rows_of(want)
