"""Writers that deliver sink payloads: text files, the message bus, JDBC, a key-value hash, a search index.

Each writer takes rows already reduced to what the store must hold (see
``kelvin.sinks.payloads``) so a retried task rewrites the same values: one
write per sensor for the table and the hash, one id per document for the index.
Client-based writers open one client per partition and batch their calls.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the ``line`` column as text files."""
    lines.select("line").write.mode(mode).text(path)


def publish_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Append ``value`` (and ``topic``) rows to a Kafka topic, without a key.

    Needs the Spark Kafka connector on the classpath. Delivery is at least once.
    """
    out = messages.select("topic", "value") if topic is None else messages.selectExpr("value")
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


MERGE_SQL = (
    "MERGE INTO {table} t USING {staging} s ON t.seneot = s.seneot "
    "WHEN MATCHED THEN UPDATE SET temp = s.temp "
    "WHEN NOT MATCHED THEN INSERT (seneot, temp) VALUES (s.seneot, s.temp)"
)
MYSQL_UPSERT_SQL = (
    "INSERT INTO {table} (seneot, temp) SELECT seneot, temp FROM {staging} "
    "ON DUPLICATE KEY UPDATE temp = VALUES(temp)"
)


def jdbc_upsert(
    upserts: DataFrame,
    url: str,
    table: str = "temperature",
    properties: dict[str, str] | None = None,
    staging: str | None = None,
    statement: str = MERGE_SQL,
) -> None:
    """Update-else-insert ``(seneot, temp)`` rows into ``table`` through a staging table.

    The executors write the staging table in parallel; one set-based statement
    then merges it on the database, so the table changes once per sensor and a
    replay of the same rows leaves it as it is. Use ``MYSQL_UPSERT_SQL`` for
    MySQL (``seneot`` must be a unique key there).
    """
    props = dict(properties or {})
    staging = staging or f"{table}_staging"
    upserts.select("seneot", "temp").write.jdbc(url, staging, mode="overwrite", properties=props)
    jvm = upserts.sparkSession._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(statement.format(table=table, staging=staging))
        finally:
            stmt.close()
    finally:
        conn.close()


class HashClient(Protocol):
    def hset_many(self, hash_name: str, mapping: dict[str, str]) -> None: ...

    def close(self) -> None: ...


def redis_client_factory(host: str, port: int = 6379, **kwargs: Any) -> Callable[[], HashClient]:
    """A factory of clients for a Redis server (needs the ``redis`` package on the executors)."""

    def make() -> HashClient:
        import redis

        conn = redis.Redis(host=host, port=port, **kwargs)

        class _Client:
            def hset_many(self, hash_name: str, mapping: dict[str, str]) -> None:
                conn.hset(hash_name, mapping=mapping)

            def close(self) -> None:
                conn.close()

        return _Client()

    return make


def write_hash_fields(fields: DataFrame, client_factory: Callable[[], HashClient], batch: int = 1000) -> None:
    """Set (hash, field, value) rows, one client per partition, ``batch`` fields per call."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            pending: dict[str, dict[str, str]] = {}
            n = 0
            for r in rows:
                pending.setdefault(r["hash"], {})[r["field"]] = r["value"]
                n += 1
                if n >= batch:
                    for h, m in pending.items():
                        client.hset_many(h, m)
                    pending, n = {}, 0
            for h, m in pending.items():
                client.hset_many(h, m)
        finally:
            client.close()

    fields.select("hash", "field", "value").foreachPartition(send)


class BulkClient(Protocol):
    def bulk(self, body: str) -> None: ...

    def close(self) -> None: ...


def http_bulk_client_factory(base_url: str, timeout: float = 30.0) -> Callable[[], BulkClient]:
    """A factory of clients that POST newline-delimited bulk bodies to ``<base_url>/_bulk``."""

    def make() -> BulkClient:
        import urllib.request

        class _Client:
            def bulk(self, body: str) -> None:
                req = urllib.request.Request(
                    f"{base_url.rstrip('/')}/_bulk",
                    data=body.encode("utf-8"),
                    headers={"Content-Type": "application/x-ndjson"},
                    method="POST",
                )
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    check_bulk_reply(resp.read())

            def close(self) -> None:
                pass

        return _Client()

    return make


def check_bulk_reply(reply: bytes) -> None:
    """Raise if the index refused a document: it answers 200 all the same."""
    answer = json.loads(reply)
    if answer.get("errors"):
        refused = [a for item in answer["items"] for a in item.values() if a.get("error")]
        raise RuntimeError(f"{len(refused)} documents were not indexed, the first: {refused[:1]}")


def bulk_body(docs: Iterable[dict[str, Any]]) -> str:
    """Bulk request text: an ``index`` action with the document id, then the document."""
    out = []
    for d in docs:
        out.append(json.dumps({"index": {"_index": d["index"], "_id": d["doc_id"]}}, ensure_ascii=False))
        out.append(
            json.dumps(
                {"senor_id": d["senor_id"], "temperature": d["temperature"], "timestamp": d["timestamp"]},
                ensure_ascii=False,
            )
        )
    return "\n".join(out) + "\n"


def index_documents(docs: DataFrame, client_factory: Callable[[], BulkClient], bulk_size: int = 500) -> None:
    """Index documents in bulk by id, one client per partition: a replay overwrites, never duplicates."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            chunk: list[dict[str, Any]] = []
            for r in rows:
                chunk.append(r.asDict())
                if len(chunk) >= bulk_size:
                    client.bulk(bulk_body(chunk))
                    chunk = []
            if chunk:
                client.bulk(bulk_body(chunk))
        finally:
            client.close()

    docs.select("index", "doc_id", "senor_id", "temperature", "timestamp").foreachPartition(send)
