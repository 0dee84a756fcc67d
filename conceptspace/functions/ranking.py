"""Score ordering and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, rint, row_number

# Scores equal to nine decimal places are tied, so that rounding error does not affect ranks.
SCORE_SCALE = 1e9


def quantize_score(score: Column) -> Column:
    """Quantize ``score`` to an integer so that tied scores compare equal."""
    return rint(score * SCORE_SCALE).cast("bigint")


def ranking_order(tie_breaker: Column, score_col: str = "weight") -> list[Column]:
    """Return the sort order for a ranking: descending score, then ``tie_breaker``."""
    return [quantize_score(col(score_col)).desc(), tie_breaker]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a new 1-based ``rank`` column.

    For small ``top_n``, Spark applies the limit on both sides of the shuffle, so a skewed group
    shuffles at most ``top_n`` rows from each task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= top_n)
