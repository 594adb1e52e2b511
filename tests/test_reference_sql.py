"""Every job with reference SQL returns exactly the SQL's rows, on small and on odd tables."""

from __future__ import annotations

import pytest

from kelvin.jobs import ingest_jobs as ing
from kelvin.jobs import keyed_jobs as kj
from kelvin.jobs import readings_jobs as rj
from kelvin.jobs import sink_jobs as sj
from kelvin.jobs import text_jobs as tx
from kelvin.jobs import time_jobs as tj

from .conftest import assert_same_rows

CASES = {
    "text_scan": (ing.text_scan_job, ing.TEXT_SCAN_SQL),
    "parse_readings": (ing.parse_readings_job, ing.PARSE_READINGS_SQL),
    "reading_rejects": (ing.reading_rejects_job, ing.READING_REJECTS_SQL),
    "readings_ingest": (ing.readings_ingest_job, ing.READINGS_INGEST_SQL),
    "route_union_report": (ing.route_union_report_job, ing.ROUTE_UNION_REPORT_SQL),
    "prefix_filter_report": (ing.prefix_filter_report_job, ing.PREFIX_FILTER_REPORT_SQL),
    "kafka_readings_parse": (ing.kafka_readings_parse_job, ing.KAFKA_READINGS_PARSE_SQL),
    "project": (rj.project_job, rj.PROJECT_SQL),
    "filter_below": (rj.filter_below_job, rj.FILTER_BELOW_SQL),
    "filter_prefix": (rj.filter_prefix_job, rj.FILTER_PREFIX_SQL),
    "custom_filter": (rj.custom_filter_job, rj.CUSTOM_FILTER_SQL),
    "filter_odd_tag": (rj.filter_odd_tag_job, rj.FILTER_ODD_TAG_SQL),
    "route_split": (rj.route_split_job, rj.ROUTE_SPLIT_SQL),
    "route_select": (rj.route_select_job, rj.ROUTE_SELECT_SQL),
    "union_all": (rj.union_all_job, rj.UNION_ALL_SQL),
    "connect_status": (rj.connect_status_job, rj.CONNECT_STATUS_SQL),
    "freezing_side_output": (rj.freezing_side_output_job, rj.FREEZING_SIDE_OUTPUT_SQL),
    "render_readings": (rj.render_readings_job, sj.RENDER_READINGS_SQL),
    "assign_event_time": (rj.assign_event_time_job, rj.ASSIGN_EVENT_TIME_SQL),
    "readings_dedup": (rj.readings_dedup_job, rj.READINGS_DEDUP_SQL),
    "latest_reading_per_sensor": (rj.latest_reading_per_sensor_job, rj.LATEST_READING_PER_SENSOR_SQL),
    "latest_reading_by_event_time": (rj.latest_reading_by_event_time_job, rj.LATEST_READING_BY_EVENT_TIME_SQL),
    "rolling_sum": (kj.rolling_sum_job, kj.ROLLING_SUM_SQL),
    "rolling_reduce": (kj.rolling_reduce_job, kj.ROLLING_REDUCE_SQL),
    "jump_alert": (kj.jump_alert_job, kj.JUMP_ALERT_SQL),
    "jump_alert_zero_start": (kj.jump_alert_zero_start_job, kj.JUMP_ALERT_ZERO_START_SQL),
    "keyed_fold": (kj.keyed_fold_job, kj.KEYED_FOLD_SQL),
    "rising_alert": (kj.rising_alert_job, kj.RISING_ALERT_SQL),
    "alert_feed": (kj.alert_feed_job, kj.ALERT_FEED_SQL),
    "alert_counts_daily": (kj.alert_counts_daily_job, kj.ALERT_COUNTS_DAILY_SQL),
    "tumbling_min": (tj.tumbling_min_job, tj.TUMBLING_MIN_SQL),
    "tumbling_summary": (tj.tumbling_summary_job, tj.TUMBLING_SUMMARY_SQL),
    "tumbling_min_drop_late": (tj.tumbling_min_drop_late_job, tj.TUMBLING_MIN_DROP_LATE_SQL),
    "window_min_late_rows": (tj.window_min_late_rows_job, tj.WINDOW_MIN_LATE_ROWS_SQL),
    "window_min_corrections": (tj.window_min_corrections_job, tj.WINDOW_MIN_CORRECTIONS_SQL),
    "sensor_silences": (tj.sensor_silences_job, tj.SENSOR_SILENCES_SQL),
    "lateness_bounded": (tj.lateness_bounded_job, tj.LATENESS_BOUNDED_SQL),
    "lateness_periodic": (tj.lateness_periodic_job, tj.LATENESS_PERIODIC_SQL),
    "lateness_ascending": (tj.lateness_ascending_job, tj.LATENESS_ASCENDING_SQL),
    "lateness_punctuated": (tj.lateness_punctuated_job, tj.LATENESS_PUNCTUATED_SQL),
    "lateness_summary": (tj.lateness_summary_job, tj.LATENESS_SUMMARY_SQL),
    "tokenize_space": (tx.tokenize_space_job, tx.TOKENIZE_SPACE_SQL),
    "tokenize_whitespace": (tx.tokenize_whitespace_job, tx.TOKENIZE_WHITESPACE_SQL),
    "file_word_count": (tx.file_word_count_job, tx.FILE_WORD_COUNT_SQL),
    "word_count_by_source": (tx.word_count_by_source_job, tx.WORD_COUNT_BY_SOURCE_SQL),
    "top_words": (tx.top_words_job, tx.TOP_WORDS_SQL),
    "line_sink": (sj.line_sink_job, sj.LINE_SINK_SQL),
    "kafka_sink": (sj.kafka_sink_job, sj.KAFKA_SINK_SQL),
    "jdbc_upsert": (sj.jdbc_upsert_job, sj.JDBC_UPSERT_SQL),
    "redis_hash_sink": (sj.redis_hash_sink_job, sj.REDIS_HASH_SINK_SQL),
    "search_index_sink": (sj.search_index_sink_job, sj.SEARCH_INDEX_SINK_SQL),
    "stored_value_lookup": (sj.stored_value_lookup_job, sj.STORED_VALUE_LOOKUP_SQL),
    "sink_reconciliation": (sj.sink_reconciliation_job, sj.SINK_RECONCILIATION_SQL),
    "readings_to_jdbc": (sj.readings_to_jdbc_job, sj.READINGS_TO_JDBC_SQL),
    "readings_to_redis": (sj.readings_to_redis_job, sj.READINGS_TO_REDIS_SQL),
    "readings_to_search_index": (sj.readings_to_search_index_job, sj.READINGS_TO_SEARCH_INDEX_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
