"""Z-scores: the number of sample standard deviations between a value and the mean."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from stallwise.functions.measures import sum_columns, as_column, or_zero


def stable_stddev(column: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, 0 if all are equal.

    Merging partial aggregates can introduce floating-point error, which z-scores would amplify.
    """
    value_sql = f"double(`{column}`)"
    return expr(
        f"stddev_samp({value_sql}) * if(min({value_sql}) < max({value_sql}), 1, 0)"
    )


def moment_columns(metrics: Iterable[str]) -> list[Column]:
    """Build the ``<metric>_mean`` and ``<metric>_std`` aggregate expressions for each metric."""
    columns = []
    for metric in metrics:
        mean = expr(f"avg(double(`{metric}`))")
        columns += [
            mean.alias(f"{metric}_mean"),
            stable_stddev(metric).alias(f"{metric}_std"),
        ]
    return columns


def z_score(value: Column | str, mean: Column | str, std: Column | str) -> Column:
    """Return the z-score, or 0 if the standard deviation is zero or undefined."""
    return or_zero(try_divide(as_column(value).cast("double") - as_column(mean), std))


def compute_z_scores(df: DataFrame, metrics: Sequence[str]) -> dict[str, Column]:
    """Return each metric's z-score over all of ``df``, scanning it once to compute the moments.

    The moments are collected as a single row and inlined as literals, so no join is needed.
    """
    moments = df.agg(*moment_columns(metrics)).first()
    return {
        metric: (
            (col(metric).cast("double") - moments[f"{metric}_mean"])
            / moments[f"{metric}_std"]
            if moments[f"{metric}_std"]
            else lit(0.0)
        )
        for metric in metrics
    }


def weighted_sum(
    scores: Mapping[str, Column], weights: Mapping[str, float | Column]
) -> Column:
    return sum_columns(score * weights[metric] for metric, score in scores.items())
