"""Landed-file ingest: each file once, reruns add nothing, a run that died leaves no rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from kelvin.jobs import ingest_jobs as ing
from kelvin.sources.tables import read_table


def test_ingest_once_and_after_a_failed_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    lines = read_table(spark, small_dir, "reading_lines")
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    ing.ingest_landed_readings(spark, first, out)
    n_first = ing.ingested(spark, out).count()
    # A run that wrote rows but died before its manifest entry: made up for the test.
    spark.createDataFrame(
        [("landing/x.csv", 1, "s", 1, 1.0, None)],
        "file_name string, line_no long, sensor_id string, ts long, temperature double, landed_at timestamp",
    ).write.parquet(f"{out}/readings/run=unfinished")
    assert ing.ingested(spark, out).count() == n_first
    ing.ingest_landed_readings(spark, lines, out)
    ing.ingest_landed_readings(spark, lines, out)
    done = ing.ingested(spark, out)
    valid = ing.parse_readings_job(spark, small_dir).dropDuplicates(["file_name", "line_no"])
    assert done.count() == valid.count()
    assert done.select("file_name", "line_no").distinct().count() == done.count()
    rejects = ing.ingested(spark, out, "rejects")
    assert rejects.count() == ing.reading_rejects_job(spark, small_dir).dropDuplicates(["file_name", "line_no"]).count()


def test_quarantine_and_accepted_records_cover_the_input_once(spark, small_dir, tmp_path):
    for _ in range(2):
        found = ing.ingest_quarantine_job(spark, small_dir, str(tmp_path))
    rejected = {r["source"]: r["count"] for r in found.groupBy("source").count().collect()}
    assert found.select("source", "origin", "position").distinct().count() == found.count()
    lines = read_table(spark, small_dir, "reading_lines").select("file_name", "line_no").distinct().count()
    valid = ing.parse_readings_job(spark, small_dir).select("file_name", "line_no").distinct().count()
    assert rejected["files"] == lines - valid
    records = read_table(spark, small_dir, "topic_records")
    place = ["kafka_partition", "kafka_offset"]
    for topic, accepted in (
        ("sensor-raw", ing.kafka_readings_parse_job(spark, small_dir)), ("vehicle-notify", ing.json_ingest_job(spark, small_dir))
    ):
        every = records.where(F.col("topic") == topic).select(place).distinct().count()
        assert rejected[topic] == every - accepted.select(place).distinct().count()
    nulls = found.where("body IS NULL AND source <> 'files'").select("reason").distinct().collect()
    assert [r[0] for r in nulls] in ([], ["missing"])
