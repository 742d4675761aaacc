"""Records of the analytics feeds, typed from stored page bodies.

Platforms send the same field as text or as a number and dates in two forms, so every field is first
read as text and then cast; what doesn't fit its type becomes null. All fields are read in one pass
over a body, whichever feed it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.columns import strip_spaces
from retail_lake.operators.dedup import keep_first
from retail_lake.sources.api import is_decodable, page_records

#: Columns of the records of each endpoint, with their types.
FEED_COLUMNS = {
    "reports": {
        "date": "date", "sessionSource": "string", "sessionMedium": "string", "sessionCampaignName": "string",
        "sessions": "bigint", "totalUsers": "bigint", "conversions": "bigint", "totalRevenue": "decimal(18,2)",
    },
    "realtime": {"minutesAgo": "int", "country": "string", "activeUsers": "bigint"},
    "segments": {"id": "string", "name": "string", "description": "string", "modified": "timestamp"},
    "export": {"event": "string", "time": "epoch", "distinct_id": "string", "insert_id": "string", "city": "string"},
    "engage": {"distinct_id": "string", "email": "string", "last_seen": "timestamp"},
}
FIELDS = {name: kind for columns in FEED_COLUMNS.values() for name, kind in columns.items()}

#: What tells one record of a feed from another; a later one replaces it. Other records stay as they are.
FEED_KEYS = {
    "reports": ("date", "sessionSource", "sessionMedium", "sessionCampaignName"),
    "segments": ("id",),
    "export": ("insert_id",),
    "engage": ("distinct_id",),
}

# Some platforms mark their own fields with $ and keep them in an inner object.
_INNER = {"time", "distinct_id", "insert_id", "city", "email", "last_seen"}
_RECORD_SCHEMA = ", ".join(
    [f"`{name}` string" for name in FIELDS if name not in _INNER]
    + ["`$distinct_id` string"]
    + [f"{p} struct<`time`: string, distinct_id: string, `$insert_id`: string, `$city`: string, `$email`: string, `$last_seen`: string>" for p in ("properties", "`$properties`")]
)

# Seconds of the first and last moment that a timestamp can be written for.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _text(name: str) -> Column:
    if name not in _INNER:
        return F.col(f"r.`{name}`")
    inner = [f"r.{p}.`{name if name in ('time', 'distinct_id') else '$' + name}`" for p in ("properties", "`$properties`")]
    return F.coalesce(*([F.col("r.`$distinct_id`")] if name == "distinct_id" else []), *map(F.col, inner))


def _typed(text: Column, kind: str) -> Column:
    """A text as its type, or null; times without a zone are UTC."""
    if kind == "string":
        return text
    text = strip_spaces(text)
    if kind == "date":
        dashed = F.regexp_replace(text, "^(\\d{4})(\\d\\d)(\\d\\d)$", "$1-$2-$3")
        return F.when(dashed.rlike("^\\d{4}-\\d\\d-\\d\\d$"), dashed.try_cast("date"))
    if kind == "epoch":
        seconds = text.try_cast("decimal(20,6)")
        return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds))
    if kind == "timestamp":
        zoned = F.when(text.rlike("\\d\\d:\\d\\d(:\\d\\d(\\.\\d+)?)?$") & ~text.rlike("[+-]\\d\\d:\\d\\d$"), F.concat(text, F.lit("Z"))).otherwise(text)
        return F.when(text.rlike("^\\d{4}-\\d\\d-\\d\\d"), zoned.try_cast("timestamp"))
    return text.try_cast(kind)


def feed_records(pages: DataFrame) -> DataFrame:
    """One row for each object in the data of a decodable page, with the typed fields of all feeds.

    Fields of other feeds are null. Also returns record_index (from 0), the page's page_id,
    request_url, fetched_at, _source_system, endpoint and _ingestion_date.
    """
    own = ["page_id", "_source_system", "endpoint", "request_url", "fetched_at", "_ingestion_date"]
    records = pages.where(is_decodable(pages)).select(*own, F.posexplode(page_records(pages)).alias("record_index", "record"))
    records = records.where(F.json_object_keys("record").isNotNull()).withColumn("r", F.from_json("record", _RECORD_SCHEMA))
    return records.select(
        "page_id", F.col("record_index").cast("int").alias("record_index"), "_source_system", "endpoint",
        *(_typed(_text(name), kind).alias(name) for name, kind in FIELDS.items()),
        "request_url", "fetched_at", "_ingestion_date",
    )


def latest_records(records: DataFrame) -> DataFrame:
    """The last restatement of each record: from the latest-fetched page, then the greatest page_id and index.

    Records without a key count each by itself, once for each request.
    """
    place = F.array(F.lit("place"), F.col("request_url"), F.col("record_index").cast("string"))
    key = place
    for endpoint, columns in FEED_KEYS.items():
        own = F.array(F.lit("key"), *(F.col(c).cast("string") for c in columns))
        known = F.lit(True) if len(columns) > 1 else F.col(columns[0]).isNotNull()
        key = F.when((F.col("endpoint") == endpoint) & known, own).otherwise(key)
    order = [F.col(c).desc_nulls_last() for c in ("fetched_at", "page_id", "record_index")]
    return keep_first(records.withColumn("_key", key), ["_source_system", "endpoint", "_key"], order).drop("_key")
