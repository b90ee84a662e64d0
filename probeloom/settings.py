"""Size thresholds that control when work is split further, each set through Spark config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer setting. Limits select an execution plan and never truncate results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum rows per group that one task may hold in memory, as a list or as NumPy arrays.
MAX_MEMORY_ROWS = Limit("spark.probeloom.maxMemoryRows", 1_000_000)

# Maximum rows per group that one task may sort or write. Sorts spill, so this bounds runtime.
MAX_SORT_ROWS = Limit("spark.probeloom.maxSortRows", 16_000_000)

# Maximum size of a broadcast table, in measured row bytes.
MAX_BROADCAST_BYTES = Limit("spark.probeloom.maxBroadcastBytes", 512 * 1024 * 1024)

# Number of outputs that per-array jobs commit per step. An interruption loses at most one step.
OUTPUTS_PER_STEP = Limit("spark.probeloom.outputsPerStep", 10_000)
