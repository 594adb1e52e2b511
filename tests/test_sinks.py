"""Sink writers: one write per sensor, documents by id, replays leave the store unchanged."""

from __future__ import annotations

import json

import pytest

from kelvin.jobs import sink_jobs as sj
from kelvin.sinks import payloads as S
from kelvin.sinks import writers as Wr

from .conftest import duck


class FileHashClient:
    """Records hash writes as JSON lines in a folder (a stand-in store for tests)."""

    def __init__(self, folder):
        import os
        import uuid

        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def hset_many(self, hash_name, mapping):
        with open(self.path, "a") as f:
            for k, v in mapping.items():
                f.write(json.dumps([hash_name, k, v]) + "\n")

    def close(self):
        pass


class FileBulkClient(FileHashClient):
    def bulk(self, body):
        with open(self.path, "a") as f:
            f.write(body)


def replay_store(folder):
    import glob

    store = {}
    for p in sorted(glob.glob(f"{folder}/*.jsonl")):
        for line in open(p):
            h, k, v = json.loads(line)
            store[(h, k)] = v
    return store


def test_hash_writes_are_idempotent(spark, small_dir, tmp_path):
    fields = S.hash_fields(spark.read.parquet(f"{small_dir}/readings.parquet"), ["seq"])
    folder = str(tmp_path)
    Wr.write_hash_fields(fields, lambda: FileHashClient(folder))
    once = replay_store(folder)
    Wr.write_hash_fields(fields, lambda: FileHashClient(folder))
    assert replay_store(folder) == once
    assert len(once) == fields.count()


def test_documents_indexed_by_id(spark, small_dir, tmp_path):
    docs = sj.search_index_sink_job(spark, small_dir)
    folder = str(tmp_path)
    for _ in range(2):
        Wr.index_documents(docs, lambda: FileBulkClient(folder), bulk_size=50)
    import glob

    ids = []
    for p in glob.glob(f"{folder}/*.jsonl"):
        lines = open(p).read().splitlines()
        for action, doc in zip(lines[0::2], lines[1::2]):
            meta = json.loads(action)["index"]
            assert meta["_index"] == "sensor_reading"
            assert set(json.loads(doc)) == {"senor_id", "temperature", "timestamp"}
            ids.append(meta["_id"])
    assert len(set(ids)) == docs.count() and len(ids) == 2 * docs.count()


def test_upsert_laws(spark, small_dir):
    after = sj.jdbc_upsert_job(spark, small_dir)
    con = duck(small_dir)
    old = con.execute("SELECT count(*) FROM temperature").fetchall()[0][0]
    new_ids = con.execute(
        "SELECT count(DISTINCT sensor_id) FROM readings WHERE isfinite(temperature) "
        "AND sensor_id NOT IN (SELECT seneot FROM temperature)"
    ).fetchall()[0][0]
    assert after.count() == old + new_ids
    assert after.select("seneot").distinct().count() == after.count()


def test_bulk_body_format():
    body = Wr.bulk_body([{"index": "i", "doc_id": "7", "senor_id": "s", "temperature": "1.0", "timestamp": "5"}])
    assert body == '{"index": {"_index": "i", "_id": "7"}}\n{"senor_id": "s", "temperature": "1.0", "timestamp": "5"}\n'


def test_jdbc_statements_and_bus_payload(spark):
    merge = Wr.MERGE_SQL.format(table="temperature", staging="temperature_staging")
    assert merge.startswith("MERGE INTO temperature t USING temperature_staging s ON t.seneot = s.seneot")
    assert "WHEN NOT MATCHED THEN INSERT (seneot, temp) VALUES (s.seneot, s.temp)" in merge
    mysql = Wr.MYSQL_UPSERT_SQL.format(table="temperature", staging="st")
    assert mysql.endswith("ON DUPLICATE KEY UPDATE temp = VALUES(temp)")
    readings = spark.createDataFrame([(1, "a", 5, 30.0), (1, "a", 5, 30.0)], "seq long, sensor_id string, ts_ms long, temperature double")
    msgs = S.topic_messages(readings).collect()
    assert [(m["seq"], m["topic"], m["value"]) for m in msgs] == [(1, "sink-test", "SensorReading(a,5,30.0)")] * 2


def test_refused_documents_fail_the_job():
    # Made-up replies of a search index.
    Wr.check_bulk_reply(b'{"errors": false, "items": [{"index": {"status": 201}}]}')
    with pytest.raises(RuntimeError, match="1 documents were not indexed.*mapper"):
        Wr.check_bulk_reply(b'{"errors": true, "items": [{"index": {"status": 201}}, {"index": {"status": 400, "error": "mapper"}}]}')
