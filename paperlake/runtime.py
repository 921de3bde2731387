"""Spark session setup and runtime helpers for shared scratch space, checkpointing and package distribution."""

from __future__ import annotations

import io
import math
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperlake.sources import files

# Maximum broadcast size for any job. Every broadcast is checked against this limit first.
BROADCAST_BYTES = 64 << 20

_VECTOR_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_TASK = 8 << 20

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short queries; these settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also supports externally built sessions."""
    builder = SparkSession.builder.appName("paperlake").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``session_settings``, but apply only the settings that the user has not already set."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, missing_settings)


def vectors_per_batch(dimension: int) -> int:
    """Return the number of float64 vectors in a batch of about ``_VECTOR_BATCH_BYTES``."""
    return math.ceil(_VECTOR_BATCH_BYTES / (8 * dimension))


def limit_vector_batch_size(
    spark: SparkSession, dimension: int
) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so that each batch produces only a few MB of vectors.

    Spark limits batches by input size, which does not account for the vectors that a Python worker generates.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    max_rows = vectors_per_batch(dimension)
    return session_settings(
        spark, {} if 0 < int(spark.conf.get(key)) <= max_rows else {key: str(max_rows)}
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paperlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


@contextmanager
def materialised(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` as a temporary Parquet table under the checkpoint directory.

    Unlike a checkpoint, it supports column pruning, has accurate size statistics, and is deleted on exit.
    """
    spark = rows.sparkSession
    scratch_dir = files.ScratchDirectory(
        spark, f"{get_checkpoint_dir(spark)}/materialised-"
    )
    try:
        rows.write.parquet(f"{scratch_dir.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{scratch_dir.path}/rows")
    finally:
        scratch_dir.remove()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Does nothing if the package was imported from an archive (``--py-files``), as Spark already distributes it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)


def spread(rows: DataFrame, *keys: str | Column, tasks: float = 0) -> DataFrame:
    """Repartition by key into ``tasks`` partitions, and at least one per core, before expensive per-row work.

    Adaptive query execution sizes partitions by bytes, which is a poor proxy for the cost of such work.
    """
    return rows.repartition(
        max(math.ceil(tasks), rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_text_size(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Repartition by key based on total text size, to limit the number of tokens that each task aggregates."""
    total_bytes = rows.agg(F.sum(octet_length(text))).first()[0] or 0
    return spread(rows, key, tasks=total_bytes / _TEXT_BYTES_PER_TASK)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, for work whose size cannot be measured in advance."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_broadcast_row_bytes(*columns: str) -> Column:
    """Estimate the in-memory size of a broadcast join row holding ``columns`` and a few numeric fields."""
    return octet_length(concat_ws("", *columns)) + 48


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``BROADCAST_BYTES``; otherwise the join shuffles."""
    return broadcast(rows) if size_in_bytes <= BROADCAST_BYTES else rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small, possibly empty DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
