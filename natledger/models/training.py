"""Training data preparation for Spark ML."""

from __future__ import annotations

from pyspark.sql import DataFrame

from natledger.session import checkpoint

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort distinct rows by all columns, so the layout depends only on the values.

    Spark ML's seeded sampling also depends on partitioning and row order. Fixing both means the
    same rows produce the same model on any cluster, regardless of which devices they came from.
    """
    num_partitions = MIN_PARTITIONS + df.count() // ROWS_PER_PARTITION
    repartitioned = df.repartition(num_partitions, *df.columns)
    return checkpoint(repartitioned.sortWithinPartitions(df.columns))
