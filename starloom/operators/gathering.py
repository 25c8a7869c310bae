"""A join whose single shuffle also clusters the rows for a partitioned write.

Each group gets a contiguous range of offsets based on its size, and the full range is split into equal
tasks. A small group falls in one or two tasks and produces few files, while a large group is
distributed across many tasks by join key.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import SaltingGrids

# Approximate number of rows sorted and written per task.
ROWS_PER_TASK = 250_000

GROUP = "_group"
LEFT_ROW_COUNT = "_left_rows"


def gathering_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_counts: DataFrame
) -> DataFrame:
    """Inner-join on ``keys`` and ``GROUP``, a non-null bigint with the low cardinality of a partition column.

    ``left_counts`` holds the ``LEFT_ROW_COUNT`` for each group and key. In ``right``, that column holds
    the number of left rows that each row matches.
    """
    spark = left.sparkSession
    join_keys = [GROUP, *keys]
    key_hash = F.xxhash64(GROUP, *keys)
    counts = left_counts.select(GROUP, key_hash, LEFT_ROW_COUNT, F.lit(0), F.lit(0))
    counts = counts.union(
        right.select(GROUP, key_hash, F.lit(0), F.lit(1), LEFT_ROW_COUNT)
    )
    counts = counts.toDF(GROUP, "key", "lefts", "rights", "pairs")
    group_sizes = dict(
        sorted(
            counts.groupBy(GROUP)
            .agg(F.greatest(F.sum("lefts"), F.sum("pairs")))
            .collect()
        )
    )
    right = right.drop(LEFT_ROW_COUNT)
    if not group_sizes:
        return left.join(right, join_keys)

    key_counts = counts.groupBy("key").agg(
        F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights")
    )
    if grids := SaltingGrids.for_sizes(key_counts):
        left, right = (
            grids.scatter(df, key_hash, side)
            .withColumnRenamed(f"_{side}_cell", "_cell")
            .drop(f"_{side}_copies")
            for side, df in (("left", left), ("right", right))
        )
        join_keys.append("_cell")

    *offsets, total_rows = accumulate(group_sizes.values(), initial=0)
    rows_per_task = min(
        ROWS_PER_TASK, ceil(total_rows / spark.sparkContext.defaultParallelism)
    )
    group_ranges = pa.table(
        {
            GROUP: list(group_sizes),
            "_start": offsets,
            "_size": list(group_sizes.values()),
        }
    )
    partition_id = F.floor(
        (F.col("_start") + F.pmod(F.xxhash64(*join_keys), "_size")) / rows_per_task
    ).cast("int")

    def repartition_by_task(df: DataFrame) -> DataFrame:
        assigned = df.join(
            F.broadcast(spark.createDataFrame(group_ranges)), GROUP
        ).withColumn("_task", partition_id)
        return assigned.drop("_start", "_size").repartitionById(
            ceil(total_rows / rows_per_task), "_task"
        )

    return (
        repartition_by_task(left)
        .join(repartition_by_task(right), ["_task", *join_keys])
        .drop("_task", "_cell")
    )
