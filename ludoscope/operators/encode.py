"""Encodings of labels and values: long multi-hot counts and global dense codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.session import ensure_checkpoint_dir


def dense_codes(values: DataFrame, group: str, order_cols: list[str], parts: int | None = None) -> DataFrame:
    """0-based dense rank of each distinct value within its ``group``.

    ``values`` holds distinct rows of (group, *order_cols).  Values are range
    partitioned, ranked inside each range, and shifted by the sizes of the
    ranges before them, so no single task ever sorts a whole column.  The
    ranked ranges are checkpointed once, so sizes and ranks come from the
    same partitioning.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.repartitionByRange(parts, group, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order_cols)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part", group).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    return (local.join(offsets.select("_part", group, "_offset"), ["_part", group])
            .select(group, *order_cols, (F.col("_offset") + F.col("_local") - 1).cast("bigint")
                    .alias("code")))
