"""A join that preserves parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on columns with the same name on both sides. The first key must be an integer.

    Adaptive query execution (AQE) splits a hot key across tasks only if both inputs come directly
    from a shuffle and no later step reuses the join's partitioning. An aggregation on the same
    key, before or after the join, silently disables this. Joining on ``~key`` matches the same
    rows but hides the shared key from the planner, so skew handling applies. (For two consecutive
    joins on the same keys, use this function for only one, or they share a partitioning again.)
    Spark still broadcasts a side if its measured size is small enough.
    """
    first_key, *other_keys = join_keys = [on] if isinstance(on, str) else list(on)
    right_keys = {key: f"_other_{key}" for key in join_keys}
    condition = [expr(f"~{first_key} = ~{right_keys[first_key]}")]
    condition += [expr(f"{key} = {right_keys[key]}") for key in other_keys]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
