"""Time series operators: rolling sums and gap-based sessionisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when

from footfall.functions.clock import seconds
from footfall.functions.events import EVENT_ORDER
from footfall.operators.ordered import ordered_groups, previous, running_sum
from footfall.workspace import Snapshot

_SPANS_PER_BLOCK = 64


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    value_col: str,
    span: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the rolling sum of ``value_col`` over the last ``span`` ticks, including the current one.

    ``df`` must have at most one row per key and tick. Time is partitioned into blocks, and rows near the end
    of a block are replicated to the next, so a window partition never exceeds one block plus one span.
    """
    block_ticks = span * _SPANS_PER_BLOCK
    row_block = expr(f"`{tick_col}` DIV {block_ticks}")
    last_block = expr(f"(`{tick_col}` + {span - 1}) DIV {block_ticks}")
    # Subtract cumulative sums: Spark recomputes a sliding frame for every row, but updates a growing one incrementally.
    window = Window.partitionBy(*keys, "_block").orderBy(tick_col)
    cumulative_sum, expired_sum = (
        F.sum(value_col).over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -span)
    )
    return (
        df.withColumn("_block", explode(sequence(row_block, last_block)))
        .withColumn(output_col, cumulative_sum - coalesce(expired_sum, lit(0)))
        .where(col("_block") == row_block)
        .drop("_block")
    )


def number_runs(
    events: DataFrame | Snapshot, key: str, max_gap_seconds: int, output_col: str
) -> DataFrame:
    """Add a 1-based run number per key as ``output_col``. A gap over ``max_gap_seconds`` starts a new run."""
    is_same_run = col("occurred_at") <= col("_previous_at") + seconds(max_gap_seconds)
    return (
        ordered_groups(events, [key], EVENT_ORDER)
        .add(_previous_at=previous("occurred_at"))
        .add(**{output_col: running_sum(when(is_same_run, 0).otherwise(1))})
        .rows()
        .drop("_previous_at")
    )
