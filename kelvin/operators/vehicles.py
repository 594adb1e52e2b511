"""Vehicle notification messages: JSON ingest, quarantine, dedup and reports.

Messages are parsed once into a VARIANT; keys are matched ignoring case, and a
field is typed only when its JSON type fits (an id must be a 64-bit integer, the
info list a string), so a malformed producer can't smuggle a wrong type in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.functions.parsing import control_trim

TOPIC = "vehicle-notify"

# Output field -> the key it is read from, compared ignoring case.
FIELD_KEYS = {
    "id": "id",
    "subscribe_id": "SubscribeID",
    "notification_id": "NotificationID",
    "info_ids": "InfoIDs",
}
ID_FIELDS = ("id", "subscribe_id", "notification_id")

MISSING = "missing"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"


def _field(obj: Column, key: str) -> Column:
    """The value (a VARIANT) under ``key`` of a map<string, variant>, ignoring case."""
    hits = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(key.lower()))
    return F.get(hits, 0)["value"]


def _typed(value: Column, sql_type: str, schema_name: str) -> Column:
    return F.when(F.schema_of_variant(value) == F.lit(schema_name), F.try_variant_get(value, "$", sql_type))


def _json_value(text: Column) -> Column:
    """The VARIANT of a text that is one JSON value, else null.

    The parser stops at the end of the first value. Inside a list and inside an
    object, what follows must fit as well, and only nothing fits both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def with_notice(records: DataFrame) -> DataFrame:
    """Add ``_reason`` (null when accepted) and the four typed fields.

    Each message is parsed once: the VARIANT, its shape and its key map are
    staged columns, and the typed fields leave through a one-row generator, so
    the optimizer can't copy the parse into later filters. Of a key that an
    object repeats, the last value counts.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = records.columns
    staged = (
        records
        .withColumn("_v", _json_value(F.col("value")))
        .withColumn("_shape", F.schema_of_variant("_v"))
        .withColumn(
            "_reason_n",
            F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit(MISSING))
            .when(F.col("_v").isNull(), F.lit(MALFORMED))
            .when(~F.col("_shape").startswith("OBJECT"), F.lit(NOT_OBJECT)),
        )
        .withColumn(
            "_obj", F.when(F.col("_reason_n").isNull(), F.try_variant_get("_v", "$", "map<string,variant>"))
        )
    )
    fields = [_typed(_field(F.col("_obj"), FIELD_KEYS[n]), "bigint", "BIGINT").alias(n) for n in ID_FIELDS]
    fields.append(_typed(_field(F.col("_obj"), FIELD_KEYS["info_ids"]), "string", "STRING").alias("info_ids"))
    result = F.struct(F.col("_reason_n").alias("_reason"), *fields)
    return staged.select(*[F.col(c) for c in cols], F.inline(F.array(result)))


def json_ingest(records: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """One typed row per record whose value is a JSON object; repeats stay separate rows."""
    return with_notice(records).where(F.col("_reason").isNull()).select(
        *keep, "id", "subscribe_id", "notification_id", "info_ids"
    )


def vehicle_notice_rejects(records: DataFrame) -> DataFrame:
    """Records that aren't JSON objects: kafka_partition, kafka_offset, value, reason."""
    return with_notice(records).where(F.col("_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "value", F.col("_reason").alias("reason")
    )


def vehicle_notice_dedup(notices: DataFrame) -> DataFrame:
    """One row per notification id: its earliest record (kafka_ts, partition, offset) and copies.

    A grouped minimum over a struct, combined map side, so a retried message or
    a busy subscription costs one row per task before the shuffle.
    """
    first = F.min(
        F.struct("kafka_ts", "kafka_partition", "kafka_offset", "id", "subscribe_id", "info_ids")
    ).alias("_first")
    return (
        notices.where(F.col("notification_id").isNotNull())
        .groupBy("notification_id")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            "notification_id",
            "_first.kafka_partition",
            "_first.kafka_offset",
            "_first.id",
            "_first.subscribe_id",
            "_first.info_ids",
            "_first.kafka_ts",
            "copies",
        )
    )


def vehicle_info_ids(notices: DataFrame) -> DataFrame:
    """One row per comma-separated info id (trimmed, empty items dropped), 1-based pos."""
    items = F.filter(
        F.transform(F.split(F.col("info_ids"), ",", -1), lambda x: control_trim(x)),
        lambda x: x != "",
    )
    return notices.where(F.col("info_ids").isNotNull()).select(
        "kafka_partition",
        "kafka_offset",
        "notification_id",
        F.posexplode(items).alias("_pos", "info_id"),
    ).select(
        "kafka_partition",
        "kafka_offset",
        "notification_id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        "info_id",
    )


def subscription_notice_counts(notices: DataFrame) -> DataFrame:
    """Distinct notifications per subscription and UTC hour; retries count once.

    The distinct count is planned in two phases, the first keyed by
    (subscription, hour, notification), so a busy subscription is spread out.
    """
    return (
        notices.where(F.col("subscribe_id").isNotNull() & F.col("notification_id").isNotNull())
        .groupBy("subscribe_id", F.date_trunc("hour", F.col("kafka_ts")).alias("hour_start"))
        .agg(F.count_distinct("notification_id").alias("notifications"))
    )
