"""Raw rows that silver leaves out: set aside with the columns at fault, and counted by landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.config import RefineConfig
from clicklake.operators.cleaning import apply_price_policy, fill_text, profile_row, require, type_events
from clicklake.plans.silver import bind_by_position
from clicklake.schemas import PRICE_COLUMN, RAW_COLUMNS, REQUIRED_COLUMNS, TEXT_FILL_COLUMNS
from clicklake.sources.parquet import write_table


def set_aside(spark: SparkSession, raw: DataFrame, path: str, config: RefineConfig = RefineConfig()) -> dict[str, int]:
    """Writes the rows of ``raw`` that silver drops for missing values to ``path``, replacing what was there.

    The nine raw columns stay as given; ``faults`` names the required columns
    that are missing or unreadable, else the price, if the price policy drops
    rows.  Duplicates are no faults.  Returns how many rows were ``read``,
    ``kept`` and ``set_aside``.
    """
    raw = bind_by_position(raw)
    as_given = raw.withColumn("raw", F.struct(*RAW_COLUMNS))
    typed = type_events(as_given, config.time_format, config.time_suffix)
    policy = profile_row(require(typed, REQUIRED_COLUMNS), PRICE_COLUMN, config.null_threshold, config.rel_error)
    missing = F.concat_ws(",", *(F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS))
    no_price = F.when(F.lit(policy["policy"] == "drop") & F.col(PRICE_COLUMN).isNull(), F.lit(PRICE_COLUMN))
    judged = typed.withColumn("faults", F.coalesce(F.when(missing != "", missing), no_price))
    seen = Observation("quarantine")
    judged = judged.observe(seen, F.count("*").alias("read"), F.count("faults").alias("set_aside"))
    write_table(judged.filter(F.col("faults").isNotNull()).select("raw.*", "faults"), path)
    counts = seen.get
    return {"read": counts["read"], "kept": counts["read"] - counts["set_aside"], "set_aside": counts["set_aside"]}


def account_for(landings: DataFrame, config: RefineConfig = RefineConfig()) -> DataFrame:
    """What silver does with the rows of each landing day; ``landings`` has the raw columns and ``landed_on``.

    One row per day: the rows ``landed``, and how many of them are
    ``unreadable`` (a required column is missing or unreadable), ``unpriced``
    (dropped for a missing price), ``repeats`` of a row kept from this or an
    earlier day, and ``kept``.
    """
    typed = type_events(landings.select(*RAW_COLUMNS, "landed_on"), config.time_format, config.time_suffix)
    readable = F.lit(True)
    for column in REQUIRED_COLUMNS:
        readable = readable & F.col(column).isNotNull()
    policy = profile_row(require(typed, REQUIRED_COLUMNS), PRICE_COLUMN, config.null_threshold, config.rel_error)
    drops = F.lit(policy["policy"] == "drop")
    fate = F.when(~readable, "unreadable").when(drops & F.col(PRICE_COLUMN).isNull(), "unpriced")
    judged = typed.withColumn("fate", fate)
    left_out = judged.filter(F.col("fate").isNotNull()).select("landed_on", "fate", F.lit(1).alias("rows"))

    priced = apply_price_policy(judged.filter(F.col("fate").isNull()), policy["policy"], policy["fill_value"])
    filled = fill_text(priced, TEXT_FILL_COLUMNS, config.fill_value)
    # Copies are counted by day before equal rows of different days meet.
    copies = filled.groupBy(*RAW_COLUMNS, "landed_on").agg(F.count("*").alias("rows"))
    first = F.min("landed_on").over(Window.partitionBy(*RAW_COLUMNS))
    copies = copies.withColumn("kept", (F.col("landed_on") == first).cast("long"))
    fates = copies.select("landed_on", F.inline(F.array(
        F.struct(F.lit("kept").alias("fate"), F.col("kept").alias("rows")),
        F.struct(F.lit("repeats").alias("fate"), (F.col("rows") - F.col("kept")).alias("rows")),
    )))
    count = lambda fate: F.coalesce(F.sum(F.when(F.col("fate") == fate, F.col("rows"))), F.lit(0)).cast("long")
    return left_out.unionByName(fates).groupBy("landed_on").agg(
        F.sum("rows").alias("landed"), *[count(f).alias(f) for f in ("unreadable", "unpriced", "repeats", "kept")]
    )
