"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from duewatch.functions.expressions import alias_columns, over
from duewatch.operators.joins import join_summary
from duewatch.sources.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _compute_partition_offsets(
    partitioned_df: DataFrame, groups: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, compute the group's sum over preceding and over all partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    preceding_window = over(groups, ["slice_id"], _PRECEDING_ROWS_FRAME)
    full_window = over(groups, ["slice_id"], _ALL_ROWS_FRAME)
    subtotals = partitioned_df.groupBy("slice_id", *groups).agg(
        *alias_columns(**{name: f"sum({name})" for name in amounts})
    )
    offsets = subtotals.selectExpr(
        "slice_id",
        *groups,
        f"count(*) {full_window} AS pieces",
        *(f"sum({name}) {preceding_window} AS {name}_carried" for name in amounts),
        *(f"sum({name}) {full_window} AS {name}_overall" for name in amounts),
    )
    return offsets.where("pieces > 1").drop("pieces")


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_before``, the sum over a group's preceding rows, and ``<amount>_total``, the group total.

    A window over ``groups`` would sort each group in one task. Instead, rows are range partitioned into roughly
    equal sizes regardless of group boundaries. Windows run within each partition, and the group's sum from earlier
    partitions is added as an offset. Range bounds are sampled, so the partitions are materialized to keep them stable.

    Rows that tie on ``order`` share a partition and have a nondeterministic order; aggregate them first.
    """
    by_range = df.repartitionByRange(*map(expr, [*groups, *order]))
    partitioned_df = materialize(
        by_range.withColumn("slice_id", spark_partition_id()), "slices"
    )
    window_keys = ["slice_id", *groups]
    preceding_window = over(window_keys, order, _PRECEDING_ROWS_FRAME)
    full_window = over(window_keys, order, _ALL_ROWS_FRAME)
    local_totals = partitioned_df.selectExpr(
        "*",
        *(
            f"nvl(sum({name}) {preceding_window}, 0) AS {name}_before"
            for name in amounts
        ),
        *(f"sum({name}) {full_window} AS {name}_total" for name in amounts),
    )
    if len(partitioned_df.inputFiles()) <= 1:
        # All rows are in one partition, so no offsets are needed.
        return local_totals.drop("slice_id")
    offsets = broadcast(_compute_partition_offsets(partitioned_df, groups, amounts))
    return join_summary(local_totals, offsets, window_keys).selectExpr(
        *df.columns,
        *(
            f"{name}_before + nvl({name}_carried, 0) AS {name}_before"
            for name in amounts
        ),
        *(f"nvl({name}_overall, {name}_total) AS {name}_total" for name in amounts),
    )
