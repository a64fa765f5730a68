"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range partitioned and sorted, materialised once with
``checkpoint()`` so both passes see the same partitions, counted per
partition, and numbered as the partition's offset plus the row's place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmon.tables import shared_dir


def row_numbers(df: DataFrame, order: list[str], name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column following ascending ``order``.

    Rows with equal keys get distinct numbers in an unspecified order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    # The low 33 bits of monotonically_increasing_id count rows within a partition.
    local = sorted_df.withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long"))
            .drop("_pid", "_mid", "_idx", "_off"))
