"""Salted many-to-one joins for hot keys that are too large for a single task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That does not
hold when one side is an aggregate or stays partitioned between iterations, so those joins are salted here.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from paperlake.runtime import create_local_dataframe
from paperlake.schemas import LONG, build_schema

SHARD_ROWS = 200_000

# The shard size grows so that hot keys fill about this many shards. Keys larger than a shard are always
# split, and their number cannot exceed this value, which bounds the broadcast table (two longs per key).
_MAX_SHARDS = 1_000_000
_HOT_KEY_SCHEMA = build_schema(_key_hash=LONG, _shards=LONG)


class Salting:
    """Splits each hot value of ``key`` into shards of about ``SHARD_ROWS`` rows.

    ``key_counts`` has one row per key, with its row count in the column named by ``count``. If there
    are no hot keys, every method produces the same plan as it would without salting.
    """

    def __init__(self, key_counts: DataFrame, key: str, count: str) -> None:
        self._shards = {}
        if (
            hot_row_count := key_counts.filter(col(count) > SHARD_ROWS)
            .agg(F.sum(count))
            .first()[0]
        ):
            shard_rows = max(SHARD_ROWS, math.ceil(hot_row_count / _MAX_SHARDS))
            hot_keys = (
                key_counts.filter(col(count) > shard_rows)
                .select(xxhash64(key), count)
                .collect()
            )
            self._shards = {
                key_hash: math.ceil(row_count / shard_rows)
                for key_hash, row_count in hot_keys
            }
        self._key = key
        self.join_keys = [key, "_salt"] if self._shards else [key]

    def scatter(self, many: DataFrame, by: str) -> DataFrame:
        """Salt each row by hashing the ``by`` column, so shard assignment is deterministic across retries."""
        if not self._shards:
            return many
        return (
            self._with_shards(many)
            .withColumn("_salt", pmod(xxhash64(by), "_shards"))
            .drop("_shards")
        )

    def replicate(self, one: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self._shards:
            return one
        all_salts = explode(sequence(lit(0), col("_shards") - 1))
        return self._with_shards(one).withColumn("_salt", all_salts).drop("_shards")

    def join(
        self, many: DataFrame, one: DataFrame, by: str, how: str = "inner"
    ) -> DataFrame:
        """Return the salted equivalent of ``many.join(one, key, how)``. Supports inner and left joins."""
        return (
            self.scatter(many, by)
            .join(self.replicate(one), self.join_keys, how)
            .drop("_salt")
        )

    def _with_shards(self, df: DataFrame) -> DataFrame:
        hot_keys = broadcast(
            create_local_dataframe(
                df.sparkSession, list(self._shards.items()), _HOT_KEY_SCHEMA
            )
        )
        joined = df.withColumn("_key_hash", xxhash64(self._key)).join(
            hot_keys, "_key_hash", "left"
        )
        return joined.fillna({"_shards": 1}).drop("_key_hash")
