"""Size thresholds at which operators switch strategy. Set them through the Spark configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark session configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = Setting("spark.shelfmatch.broadcastBytes", 128 * 1024 * 1024)

# Maximum rows per key in a single task; larger groups are split.
ROWS_PER_TASK = Setting("spark.shelfmatch.rowsPerTask", 200_000)

# Groups up to this size are compared directly; larger groups use an index.
DIRECT_GROUP_SIZE = Setting("spark.shelfmatch.directGroupSize", 200)

# Below this pair count, scoring every pair is faster than building an index.
MIN_PAIRS_FOR_INDEX = Setting("spark.shelfmatch.pairsWorthAnIndex", 8_000_000)
