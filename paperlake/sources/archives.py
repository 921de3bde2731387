"""Read text lines from zip archives, for which Spark has no built-in data source."""

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paperlake.runtime import ship_package, get_shuffle_partitions, spread
from paperlake.sources import files

_CHUNK_CHARACTERS = 1 << 19


def read_zipped_lines(
    spark: SparkSession, path: str, member_suffix: str = ".json"
) -> DataFrame:
    """Read lines from the first member ending in ``member_suffix`` in each archive matching ``path``.

    Compressed members are not splittable, so each is streamed by a single task, one chunk at a time.
    The chunks are then repartitioned so that even a single large archive is parsed in parallel.
    """
    ship_package(spark)

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first_chunk_id in zip(
                batch["uri"].to_pylist(), batch["first_chunk"].to_pylist()
            ):
                for chunk_id, lines in enumerate(
                    _iter_member_chunks(uri, member_suffix), first_chunk_id
                ):
                    yield pa.record_batch(
                        {"chunk": pa.repeat(chunk_id, len(lines)), "line": lines}
                    )

    uri = col("_metadata.file_path")
    archives_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(uri.alias("uri"), F.hash(uri).alias("first_chunk"))
    )
    chunks_df = archives_df.mapInArrow(unzip, "chunk long, line string")
    return spread(chunks_df, "chunk", tasks=get_shuffle_partitions(spark)).select(
        "line"
    )


def _iter_member_chunks(uri: str, member_suffix: str) -> Iterator[list[str]]:
    with files.open_on_worker(uri) as stream, zipfile.ZipFile(stream) as archive:
        members = [
            member
            for member in archive.infolist()
            if member.filename.endswith(member_suffix)
        ]
        if not members:
            raise ValueError(f"{uri} has no member ending in {member_suffix}")
        with io.TextIOWrapper(
            archive.open(members[0]), "utf-8-sig", errors="replace", newline="\n"
        ) as reader:
            while lines := reader.readlines(_CHUNK_CHARACTERS):
                yield [line.removesuffix("\n") for line in lines]
