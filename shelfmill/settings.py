"""Size limits, read from the Spark session config so they can be tuned with ``--conf``.

These limits only control how work is partitioned. They never drop rows from a result.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Skew threshold: keys with more rows than this are split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.shelfmill.hotKeyRows", 50_000)

# Target row count for tasks that sort or multiply narrow rows in memory.
TASK_ROWS = Setting("spark.shelfmill.taskRows", 2_000_000)

# Target chunk size for a key's concatenated values.
PIECE_BYTES = Setting("spark.shelfmill.pieceBytes", 4 << 20)

# Maximum size of a value in a single row; exceeding it raises an error. Spark's own limit is just under 2 GiB.
MAX_VALUE_BYTES = Setting("spark.shelfmill.maxValueBytes", 2_000_000_000)

# Dictionaries that need more worker memory than this are joined instead of broadcast.
BROADCAST_DICTIONARY_BYTES = Setting(
    "spark.shelfmill.broadcastDictionaryBytes", 64 << 20
)

# Similarity searches compare tiles of about this many vectors at a time.
TILE_ROWS = Setting("spark.shelfmill.tileRows", 512)

# Maximum features per vector in a full tile. Longer vectors use tiles with fewer rows or fall back to a join.
VECTOR_FEATURES = Setting("spark.shelfmill.vectorFeatures", 4096)
