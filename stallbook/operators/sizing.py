"""Size estimates for choosing between a plain query plan and one that splits hot keys.

They affect only how work is distributed, never the results. The limits derive from two standard
cluster tuning settings: the broadcast threshold and the advisory partition size.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLED_ROW_BYTES = 64
# The smallest task worth scheduling has a full task's row count divided by this value.
SMALLEST_TASK_FRACTION = 32
# Number of sampled rows that represent the smallest task.
SAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class TaskSize:
    """Target row counts per task, derived from the Spark session's configuration."""

    full_bytes: int
    parallelism: int

    @classmethod
    def of(cls, spark: SparkSession) -> "TaskSize":
        advisory_bytes = _get_conf_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        return cls(advisory_bytes, spark.sparkContext.defaultParallelism)

    @property
    def most_rows(self) -> int:
        return max(1, self.full_bytes // SHUFFLED_ROW_BYTES)

    @property
    def fewest_rows(self) -> int:
        return max(1, self.most_rows // SMALLEST_TASK_FRACTION)

    @property
    def sample_one_in(self) -> int:
        """The largest N for which a 1-in-N sample detects every key large enough to fill a task."""
        return max(1, self.fewest_rows // SAMPLES_PER_TASK)

    def rows_for(self, total_rows: int) -> int:
        """Return an even share of ``total_rows`` per core, clamped to the task size limits."""
        return min(
            self.most_rows, max(self.fewest_rows, -(-total_rows // self.parallelism))
        )

    def tasks_for(self, total_rows: int) -> int:
        """Return the number of tasks needed so that none exceeds its share of ``total_rows``."""
        return max(1, -(-total_rows // self.rows_for(total_rows)))

    def worth_splitting(self, df: DataFrame) -> bool:
        return estimate_input_bytes(df) > self.full_bytes // SMALLEST_TASK_FRACTION


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold.

    The estimate ignores filter selectivity, and a DataFrame of unknown size never fits.
    """
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to ``df``. Unknown sizes count as extremely large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def sample_by_hash(df: DataFrame, sample_key: Column, sample_one_in: int) -> DataFrame:
    """Sample about one in every ``sample_one_in`` rows for size estimation.

    Hashing selects the same rows on every attempt and lets Spark push the filter down to the
    scan, ahead of any join.
    """
    return df.filter(F.pmod(F.xxhash64(sample_key), F.lit(sample_one_in)) == 0)


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    conf_value = spark.conf.get(conf_key).strip().lower()
    number, unit_prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit_prefix)
