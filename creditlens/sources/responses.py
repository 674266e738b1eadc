"""Saved usage-summary responses: flattening, quarantine and deduplication.

A saved response row carries ``response_id, tenant_id, granularity,
range_start, range_end, fetched_at`` and the JSON ``payload``
``{"tenant_id": ..., "items": [...]}``; each item is one bucket
``{computed_amount, time_usage_started, time_usage_ended}``.

JSON is validated and parsed on the JVM (``json_object_keys``, ``from_json``)
one row at a time, so a malformed payload never fails the job: it is routed
to the quarantine frame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.session import configure

ITEM_TYPE = T.StructType(
    [
        T.StructField("computed_amount", T.DecimalType(38, 6)),
        T.StructField("time_usage_started", T.TimestampType()),
        T.StructField("time_usage_ended", T.TimestampType()),
    ]
)
PAYLOAD_TYPE = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
    ]
)

ITEM_COLUMNS = [
    "response_id",
    "tenant_id",
    "granularity",
    "time_usage_started",
    "time_usage_ended",
    "computed_amount",
]


@dataclass
class ItemsResult:
    """Flattened bucket items and the quarantined responses."""

    items: DataFrame
    quarantine: DataFrame


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; repeated keys are allowed.

    The text is put between two keys of an object: only if nothing is missing
    or left over does the object have exactly these keys.
    """
    framed = F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit(',"end":1}')))
    return framed.eqNullSafe(F.array(F.lit("p"), F.lit("end")))


def flatten_responses(responses: DataFrame) -> ItemsResult:
    """One row per bucket item of every valid response.

    ``tenant_id`` and ``granularity`` come from the response row; responses
    saved twice give rows under each ``response_id``. A payload that is not
    valid JSON is quarantined with its ``response_id``; an empty or missing
    items list gives no rows.
    """
    valid = is_json(F.col("payload"))
    checked = responses.withColumn("_valid", valid)
    parsed = checked.filter("_valid").select(
        "response_id",
        "tenant_id",
        "granularity",
        "fetched_at",
        F.explode(F.from_json("payload", PAYLOAD_TYPE)["items"]).alias("item"),
    )
    items = parsed.select(
        "response_id",
        "tenant_id",
        "granularity",
        F.col("item.time_usage_started").alias("time_usage_started"),
        F.col("item.time_usage_ended").alias("time_usage_ended"),
        F.col("item.computed_amount").alias("computed_amount"),
        "fetched_at",
    )
    quarantine = checked.filter(~F.col("_valid")).select(
        "response_id", F.lit("payload is not valid JSON").alias("reason")
    )
    return ItemsResult(items=items, quarantine=quarantine)


def usage_items(responses: DataFrame) -> DataFrame:
    """Bucket items of the valid responses."""
    return flatten_responses(responses).items.select(*ITEM_COLUMNS)


def current_buckets(responses: DataFrame) -> DataFrame:
    """One row per tenant, granularity and bucket start, from the newest response.

    The newest is the latest ``fetched_at``, ties going to the higher
    ``response_id``. A hash aggregate with a ``max`` over a struct keeps it
    partial-aggregated and skew-safe; no window sort over a tenant's history.
    """
    items = flatten_responses(responses).items
    ranked = F.struct(
        "fetched_at", "response_id", "time_usage_ended", "computed_amount"
    )
    best = items.groupBy("tenant_id", "granularity", "time_usage_started").agg(
        F.max(ranked).alias("best")
    )
    return best.select(
        "tenant_id",
        "granularity",
        "time_usage_started",
        F.col("best.time_usage_ended").alias("time_usage_ended"),
        F.col("best.computed_amount").alias("computed_amount"),
        F.col("best.response_id").alias("response_id"),
    )


def read_response_files(spark, path: str) -> ItemsResult:
    """Saved responses stored as JSON lines files, one response per line.

    Each line is ``{"tenant_id": ..., "items": [...]}``. Lines are read as
    text and validated like the table's payloads: a line that is not valid
    JSON is quarantined with its file name and text, and the items of valid
    lines are flattened with ``inline``.
    """
    configure(spark)
    lines = (
        spark.read.text(path)
        .select(F.col("value").alias("payload"), F.col("_metadata.file_name").alias("file_name"))
        .filter(F.trim("payload") != "")
        .withColumn("_valid", is_json(F.col("payload")))
    )
    parsed = lines.filter("_valid").select("file_name", F.from_json("payload", PAYLOAD_TYPE).alias("doc"))
    items = parsed.select(
        F.col("doc.tenant_id").alias("tenant_id"),
        "file_name",
        F.inline(F.coalesce(F.col("doc.items"), F.array().cast(T.ArrayType(ITEM_TYPE)))),
    )
    quarantine = lines.filter(~F.col("_valid")).select(
        "file_name", "payload", F.lit("payload is not valid JSON").alias("reason")
    )
    return ItemsResult(items=items, quarantine=quarantine)
