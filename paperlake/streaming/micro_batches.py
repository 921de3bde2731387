"""Helpers for reading file streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paperlake.runtime import (
    materialised,
    session_defaults,
    session_settings,
    get_shuffle_partitions,
)

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new files from a directory. File names must be unique, as overwritten files are not reprocessed."""
    reader = (
        spark.readStream.format(file_format).schema(schema).option("mode", "FAILFAST")
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with the given checkpoint location and trigger interval.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available data and then stops.
    ``state_partitions`` overrides the session's shuffle partitions and cannot change after the first run.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent.

        Each batch is materialised first, so that reading it several times updates the streaming state only once.
        """

        def materialise_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with materialised(batch_df) as materialised_df:
                process_batch(materialised_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(materialise_and_process)
        )
        spark = stream_df.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_shuffle_partitions(spark)
            )
        }
        with session_defaults(spark, _ROCKSDB_STATE_CONF), session_settings(
            spark, shuffle_conf
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()
