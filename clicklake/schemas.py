"""Column names and schemas of the event layers and the run log."""

from pyspark.sql import types as T

# The nine raw event fields, in the order the landing files and bronze hold them.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Integer identifiers and the money column of an event.
ID_COLUMNS = ("product_id", "category_id", "user_id")
PRICE_COLUMN = "price"
TEXT_FILL_COLUMNS = ("category_code", "brand")

# A row must carry all of these to enter silver.
REQUIRED_COLUMNS = ("event_time", "event_type", "user_id", "user_session")

# Silver adds a session label, the event day (its partition column) and the run time.
SILVER_COLUMNS = RAW_COLUMNS + ("session_id", "event_date", "ingestion_ts")

RUN_LOG_COLUMNS = ("timestamp", "job", "label", "step", "duration_sec")


def text_schema(columns=RAW_COLUMNS) -> T.StructType:
    """All-string, nullable schema: how bronze and the run log are read."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


TYPED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Silver as stored: the typed event, its session, the run time, then the day
# (the partition column comes last when read back).
SILVER_STORED_SCHEMA = T.StructType(
    TYPED_EVENT_SCHEMA.fields
    + [
        T.StructField("session_id", T.StringType(), True),
        T.StructField("ingestion_ts", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)
