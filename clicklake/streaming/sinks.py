"""Restartable streaming sinks.

Progress (source offsets and sink commits) lives in a checkpoint folder, so a
stopped query restarted on the same checkpoint resumes where it stopped: no
message is counted twice or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicklake.sources.parquet import clear
from clicklake.sources.versions import publish_version, read_version

_LIVE = "rows"


def to_parquet(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder, exactly once across restarts.

    The file sink commits each micro-batch in its own log next to the data, so
    readers of ``path`` see only committed batches.  ``available_now`` reads
    what is available and stops; otherwise batches run every
    ``processing_time``.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start(path)


def complete_to_table(aggregate: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True,
                      processing_time: str | None = None, keep: int = 3) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation as a live table at ``path``.

    Each micro-batch publishes the full, current result as a new version, so
    ``read_live`` always finds a complete table, also during a write, and a batch
    repeated after a restart is harmless; the aggregation state is restored from
    ``checkpoint``.  A run frees the space of its own versions but for the last
    ``keep``, which gives readers of older ones time to finish.
    """
    written: list[str] = []

    def replace(batch: DataFrame, _batch_id: int) -> None:
        written.append(publish_version(batch.sparkSession, path, {_LIVE: batch})[_LIVE])
        old = written[:-keep]
        del written[:-keep]
        clear(batch.sparkSession, old)

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table kept by ``complete_to_table``."""
    return read_version(spark, path, _LIVE)
