"""Numbered batches of changed rows, stored alongside a table until they are compacted into it."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paperlake.schemas import LONG, build_schema
from paperlake.sources import files

_COMPACTED = "folded"
_COMMIT_MARKER = "_COMPLETE"


@dataclass
class ChangeBatches:
    """Change log whose batches commit atomically via a marker file. Rows include their ``batch`` number."""

    spark: SparkSession
    path: str
    schema: StructType
    _written_here: list[files.ScratchDirectory] = field(
        default_factory=list, init=False
    )

    def pending(self) -> list[str]:
        """Return the data directories of the batches committed since the last compaction."""
        names = files.list_directory(self.spark, self.path)
        last_compaction = max(
            (_parse_batch_number(name) for name in names if name.endswith(_COMPACTED)),
            default=0,
        )
        batch_dirs = (
            f"{self.path}/{name}"
            for name in names
            if _parse_batch_number(name) > last_compaction
        )
        return [
            f"{path}/rows"
            for path in batch_dirs
            if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}")
        ]

    def read(self) -> DataFrame | None:
        """Read the pending batches, or return None if there are none."""
        paths = self.pending()
        return (
            self.spark.read.schema(build_schema(self.schema, batch=LONG)).parquet(
                *paths
            )
            if paths
            else None
        )

    def add(self, df: DataFrame) -> None:
        number = self._next_number()
        batch_dir = files.ScratchDirectory(self.spark, f"{self.path}/{number:012d}-")
        self._written_here.append(batch_dir)
        df.select(
            *self.schema.names, lit(number).cast(LONG).alias("batch")
        ).write.parquet(f"{batch_dir.path}/rows")
        files.write_bytes(self.spark, f"{batch_dir.path}/{_COMMIT_MARKER}")

    def mark_folded(self) -> None:
        """Mark all batches as compacted. Batches from earlier runs stay on disk but are never read again."""
        files.write_bytes(
            self.spark, f"{self.path}/{self._next_number():012d}-{_COMPACTED}"
        )
        while self._written_here:
            self._written_here.pop().remove()

    def _next_number(self) -> int:
        return (
            max(
                map(_parse_batch_number, files.list_directory(self.spark, self.path)),
                default=0,
            )
            + 1
        )


def _parse_batch_number(name: str) -> int:
    return int(name.partition("-")[0])
