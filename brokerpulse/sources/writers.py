"""Write one partition or bucket per task without sorting the rows first."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# At this many open files, a task falls back to sorting its remaining rows.
# The buffers of open file writers cannot spill to disk.
_OPEN_FILES_PER_TASK = 2


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks writing a single file skip the sort.

    By default, Spark sorts even those tasks' rows by output file, which may spill to disk.
    """
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, int(previous_value) or _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)
