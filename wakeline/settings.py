"""Tuning settings read from the Spark session. They affect query plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MEGABYTE = 1 << 20


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Inputs up to this size on disk cannot overload a task, so hot key detection is skipped.
SMALL_INPUT_BYTES = Setting("spark.wakeline.smallInputBytes", 8 * MEGABYTE)

# Minimum number of rows per split of a hot key.
MIN_ROWS_PER_SPLIT = Setting("spark.wakeline.minRowsPerPiece", 4096)

# Maximum versions of one parent that the updating join compares with a child row at a time.
VERSIONS_PER_BLOCK = Setting("spark.wakeline.versionsPerBlock", 256)

# Broadcast threshold for key sets with a known row count; larger sets use a shuffle join.
MAX_BROADCAST_ROWS = Setting("spark.wakeline.maxBroadcastRows", 1_000_000)

# Maximum boundary positions to inline in the plan; larger sets are merged by a distributed sort.
MAX_INLINE_CUTS = Setting("spark.wakeline.maxInlineCuts", 65_536)

# Number of folders at which a keyed table compacts its newest ones.
MAX_TABLE_FOLDERS = Setting("spark.wakeline.maxTableFolders", 8)

# Maximum micro-batch bytes per cluster core, for streams that read files in any order.
BYTES_PER_CORE = Setting("spark.wakeline.bytesPerCore", 2048 * MEGABYTE)

# Maximum micro-batch records per cluster core, for streams that read records in order.
RECORDS_PER_CORE = Setting("spark.wakeline.recordsPerCore", 500_000)

# State partition count for a new streaming query, fixed for its lifetime. 0 uses the shuffle
# partition count, capped at two per core. Set it explicitly if the cluster will grow substantially.
STATE_PARTITIONS = Setting("spark.wakeline.statePartitions", 0)

# Number of key hash buckets for a new streaming join. Keep it at several times the state partition
# count, and high enough for one bucket's state to fit in a Python worker's memory.
STATE_BUCKETS = Setting("spark.wakeline.stateBuckets", 1024)

# Number of salts over which a new streaming join distributes each parent's child rows. Raise it to
# about the hottest parent's fraction of all child rows times the number of state partitions.
JOIN_SALTS = Setting("spark.wakeline.joinSalts", 4)

# Minimum number of micro-batches when replaying a stored log as a stream.
MIN_REPLAY_BATCHES = Setting("spark.wakeline.minReplayBatches", 2)

# Retry a micro-batch if a straggler task lags all others by this many seconds. 0 means no timeout.
STALL_SECONDS = Setting("spark.wakeline.stallSeconds", 60)
