"""Physical plans: filters and columns reach the scan, folds never gather all rows in one task,
and operators built from expressions run no Python."""

from __future__ import annotations

import re

import pytest

from kelvin.jobs import keyed_jobs as kj
from kelvin.jobs import readings_jobs as rj
from kelvin.jobs import time_jobs as tj
from kelvin.operators import alerts, incidents, windows
from kelvin.operators import keyed as K
from kelvin.operators import lateness as L
from kelvin.plans import segmented
from kelvin.plans.segmented import plan_buckets
from kelvin.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_text(rj.filter_prefix_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(sensor_id), StringStartsWith(sensor_id,sensor_1)]" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [kj.rolling_sum_job, kj.rolling_reduce_job, kj.jump_alert_job])
def test_per_sensor_folds_have_no_single_partition(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(sensor_id" in plan


def test_watermark_gathers_only_bucket_summaries(spark, small_dir):
    plan = plan_text(L.lateness_bounded(read_table(spark, small_dir, "readings"), rows_per_bucket=500))
    # The only single-partition exchange carries one row per seq bucket, after an aggregate.
    parts = plan.split("Exchange SinglePartition")
    assert len(parts) == 2
    assert "HashAggregate" in parts[1].split("Exchange")[0]


@pytest.mark.parametrize(
    "job",
    [rj.route_split_job, rj.render_readings_job, kj.jump_alert_job, kj.rolling_sum_job,
     tj.tumbling_min_job, tj.lateness_summary_job, rj.latest_reading_per_sensor_job],
)
def test_expression_operators_run_no_python(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_latest_value_aggregate_is_hashed(spark, small_dir):
    plan = plan_text(rj.latest_reading_per_sensor_job(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_line_parse_runs_once(spark, small_dir):
    from kelvin.jobs import ingest_jobs as ing

    plan = plan_text(ing.parse_readings_job(spark, small_dir))
    # Filters on the parse sit above the generator that holds it.
    assert plan.index("Filter") < plan.index("Generate")
    assert plan.count("RLIKE") <= 2


def test_json_parse_runs_once(spark, small_dir):
    from kelvin.jobs import ingest_jobs as ing

    plan = plan_text(ing.json_ingest_job(spark, small_dir))
    assert plan.index("Filter") < plan.index("Generate")


def test_building_a_parse_starts_no_job(spark, small_dir):
    from kelvin.jobs import ingest_jobs as ing
    from kelvin.operators import parse as P

    lines = ing._lines(spark, small_dir).dropDuplicates(["file_name", "line_no"])
    spark.sparkContext.setJobGroup("building", "a plan only")
    try:
        P.parse_readings(lines, P.QUARANTINE)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 1000])
@pytest.mark.parametrize("fold", [K.rolling_sum, K.rolling_reduce, K.jump_alert])
def test_per_sensor_folds_read_and_shuffle_the_rows_once(spark, small_dir, fold, rows_per_bucket):
    df = fold(read_table(spark, small_dir, "readings"), rows_per_bucket=rows_per_bucket)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
    assert final.count("ReusedExchange") == 1


@pytest.mark.parametrize("rows_per_bucket", [5000, 500])
def test_buckets_are_even_beside_outliers_and_gaps(spark, rows_per_bucket):
    rows = spark.range(20_000).union(spark.range(10**12, 10**12 + 20_000)).union(spark.range(10**18, 10**18 + 1)).toDF("seq")
    buckets = plan_buckets(rows, "seq", rows_per_bucket)
    counts = [r["count"] for r in rows.groupBy(buckets.column().alias("bucket")).count().collect()]
    assert sum(counts) == 40_001 and len(counts) == buckets.count
    assert max(counts) < 2 * rows_per_bucket


def many_readings(spark):
    return spark.range(1000).selectExpr("id AS seq", "concat('s', id % 50) AS sensor_id", "id * 1000 AS ts_ms", "double(id % 7) AS temperature")


@pytest.mark.parametrize(
    "operator",
    [
        alerts.rising_alert,
        alerts.alert_feed,
        alerts.rising_alert_as_written,
        K.jump_alert,
        K.jump_alert_zero_start,
        K.rolling_reduce,
    ],
)
def test_more_rows_take_more_tasks_not_larger_ones(spark, monkeypatch, operator):
    monkeypatch.setattr(segmented, "ROWS_PER_TASK", 100)
    assert operator(many_readings(spark), rows_per_bucket=250).rdd.getNumPartitions() >= 10


def test_more_readings_are_summed_up_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(segmented, "ROWS_PER_TASK", 100)
    assert windows.tumbling_summary(many_readings(spark)).rdd.getNumPartitions() >= 10


def test_more_alerts_are_joined_into_incidents_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(segmented, "ROWS_PER_TASK", 100)
    alerts_of_many = many_readings(spark).selectExpr("sensor_id", "concat('kind', seq % 2) AS alert_type", "ts_ms AS event_ms", "temperature")
    found = incidents.alert_incidents(alerts_of_many, gap_ms=1000, rows_per_bucket=250)
    assert found.rdd.getNumPartitions() >= 10


def test_summaries_of_many_keys_are_carried_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(segmented, "ROWS_PER_TASK", 100)
    plan = plan_text(K.jump_alert(many_readings(spark), rows_per_bucket=250))
    assert re.search(r"hashpartitioning\(sensor_id#\d+, 10\), REPARTITION_BY_NUM", plan)
