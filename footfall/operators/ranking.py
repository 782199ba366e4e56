"""Top-N, ranking and exact quantile operators that never sort a whole large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, when

from footfall.operators.ordered import (
    group_sum,
    ordered_groups,
    row_number,
    running_sum,
)
from footfall.operators.skew import find_hot_keys, lookup
from footfall.workspace import Snapshot, snapshot


def top_rows(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``position``. Only those rows go to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group with a 1-based ``position``.

    Spark optimises this pattern into a group limit before the shuffle, so each task sends at most ``count``
    rows per group, for counts up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= count)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> Snapshot:
    """Add a global 1-based row number as ``output_col``, for input of any size."""
    global_group = ordered_groups(
        snapshot(df.withColumn("_all", lit(0))), ["_all"], order_by
    )
    return snapshot(global_group.add(**{output_col: row_number()}).rows().drop("_all"))


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the rank within the group by descending ``count``, with gaps after ties.

    If any group is hot, only the distinct counts are ranked and then joined back to the rows. Counts
    that sum to N have fewer than sqrt(2N) distinct values, which bounds the window size.
    """
    counts = snapshot(df)
    window = Window.partitionBy(*keys).orderBy(desc(count))
    if not find_hot_keys(counts, keys):
        return counts.frame.withColumn(output_col, rank().over(window).cast("bigint"))
    histogram = counts.frame.groupBy(*keys, count).agg(F.count("*").alias("_tied"))
    ranks = histogram.select(
        *keys, count, (F.sum("_tied").over(window) - col("_tied") + 1).alias(output_col)
    )
    return lookup(counts, ranks, [*keys, count])


def mark_quantile(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency_col: str,
    percent: int,
) -> DataFrame:
    """Add a column ``quantile`` whose minimum per group is the group's exact quantile.

    ``histogram`` has one row per group and ``value_col``, with its frequency in ``frequency_col`` and any
    other measures; null values are ignored. The quantile is the smallest value whose cumulative frequency
    reaches ``percent`` of the total, so 50 gives the lower median.
    """
    weight = when(col(value_col).isNotNull(), col(frequency_col))
    sorted_groups = ordered_groups(snapshot(histogram), keys, [value_col])
    cumulative = sorted_groups.add(_reached=running_sum(weight), _all=group_sum(weight))
    quantile = when(col("_reached") * 100 >= col("_all") * percent, col(value_col))
    return cumulative.rows().withColumn("quantile", quantile).drop("_reached", "_all")
