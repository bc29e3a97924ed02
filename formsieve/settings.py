"""Tuning parameters read from the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting, configurable with ``spark.conf.set(key, ...)`` or ``--conf``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Approximate row count at which a group is treated as skewed and split across tasks.
SKEWED_GROUP_ROWS = Setting("spark.formsieve.hotGroupRows", 50_000)

# Maximum size, in 64-bit words, of the broadcast Bloom filter that lets rows skip the shuffle in an anti join.
KEY_FILTER_WORDS = Setting("spark.formsieve.keyFilterWords", 2**22)

# Reports with more lines than this are compressed on export.
PLAIN_REPORT_LINES = Setting("spark.formsieve.plainReportLines", 100_000)

# Number of change sets at which a keyed table is compacted into a new snapshot.
CHANGE_SETS_PER_SNAPSHOT = Setting("spark.formsieve.changeSetsPerSnapshot", 32)
