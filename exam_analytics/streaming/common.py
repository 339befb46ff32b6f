"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Micro-batches end with the file that reaches this size.
BATCH_BYTES = 16 << 30


def file_stream(spark: SparkSession, data_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``data_dir`` with an explicit schema.

    The table may be a file, a folder of part files, or both, with later files
    beside it. New files are picked up oldest first, about ``BATCH_BYTES`` per
    micro-batch.
    """
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{data_dir.rstrip('/')}/{table}*.parquet"))


def epoch_batch(epoch_id: int) -> str:
    """Append-log batch id of a micro-batch: a replayed epoch maps to the same id."""
    return f"e{epoch_id:012d}"


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Of aggregated streams the handler gets the rows that the micro-batch changed.
    """
    query = (stream.writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
