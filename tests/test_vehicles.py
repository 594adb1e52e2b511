"""Vehicle notification parsing: object check, case-insensitive keys, strict id types."""

from __future__ import annotations

import pytest

from kelvin.operators import vehicles as V

# Made-up bus messages for the test, including malformed and oddly typed ones.
MESSAGES = [
    (0, '{"id": 1, "SubscribeID": 7, "NotificationID": 100, "InfoIDs": "1, 2,,3 ", "Title": "x"}'),
    (1, '{"id": 2, "subscribeId": 8, "notificationId": "101", "infoIds": "4"}'),
    (2, '{"id": 3.5, "SubscribeID": 99999999999999999999, "NotificationID": null}'),
    (3, '{"id": 4, "SubscribeID": 7'),
    (4, ""),
    (5, None),
    (6, "[1, 2]"),
    (7, "42"),
    (8, "null"),
    (9, '{"ID": 5, "InfoIDs": ["a"], "Detail": "caf\\u00e9 ☃"}'),
    (10, "not json"),
    (11, '{"id": 6} xyz'),
    (12, '{"id": 7}] x'),
    (13, '{"id": 8}} x'),
    (14, '{"id": 9}, {"id": 10}'),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [("vehicle-notify", 0, off, None, v, None) for off, v in MESSAGES]
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, msg_key string, value string, kafka_ts timestamp"
    )


def test_accepted_fields(records):
    got = {r["kafka_offset"]: (r["id"], r["subscribe_id"], r["notification_id"], r["info_ids"])
           for r in V.json_ingest(records).collect()}
    assert got == {
        0: (1, 7, 100, "1, 2,,3 "),
        1: (2, 8, None, "4"),
        2: (None, None, None, None),
        9: (5, None, None, None),
    }


def test_rejects(records):
    got = {r["kafka_offset"]: r["reason"] for r in V.vehicle_notice_rejects(records).collect()}
    assert got == {3: "malformed", 4: "missing", 5: "missing", 6: "not_object", 7: "not_object",
                   8: "not_object", **dict.fromkeys(range(10, 15), "malformed")}


def test_info_ids(records):
    items = [(r["kafka_offset"], r["pos"], r["info_id"])
             for r in V.vehicle_info_ids(V.json_ingest(records)).orderBy("kafka_offset", "pos").collect()]
    assert items == [(0, 1, "1"), (0, 2, "2"), (0, 3, "3"), (1, 1, "4")]


def test_dedup_and_hourly_counts_match_brute_force(spark, small_dir):
    from collections import defaultdict

    from kelvin.jobs import ingest_jobs as ing

    notices = ing._notices(spark, small_dir).collect()
    first, copies = {}, defaultdict(int)
    hourly = defaultdict(set)
    for n in notices:
        if n["notification_id"] is None:
            continue
        copies[n["notification_id"]] += 1
        key = (n["kafka_ts"], n["kafka_partition"], n["kafka_offset"])
        if n["notification_id"] not in first or key < first[n["notification_id"]][0]:
            first[n["notification_id"]] = (key, n)
        if n["subscribe_id"] is not None:
            hour = n["kafka_ts"].replace(minute=0, second=0, microsecond=0)
            hourly[(n["subscribe_id"], hour)].add(n["notification_id"])
    got = {r["notification_id"]: r for r in ing.vehicle_notice_dedup_job(spark, small_dir).collect()}
    assert got.keys() == first.keys()
    for nid, (_, n) in first.items():
        r = got[nid]
        assert (r["kafka_partition"], r["kafka_offset"], r["id"], r["subscribe_id"], r["info_ids"], r["copies"]) == (
            n["kafka_partition"], n["kafka_offset"], n["id"], n["subscribe_id"], n["info_ids"], copies[nid])
    counts = {(r["subscribe_id"], r["hour_start"]): r["notifications"]
              for r in ing.subscription_notice_counts_job(spark, small_dir).collect()}
    assert counts == {k: len(v) for k, v in hourly.items()}


def test_repeated_json_keys_are_accepted(spark):
    records = spark.createDataFrame([(0, 0, '{"id": 1, "id": 2, "x": {"a": 1, "a": 1}}')], "kafka_partition int, kafka_offset long, value string")
    assert [r["id"] for r in V.json_ingest(records).collect()] == [2]
