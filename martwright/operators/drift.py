"""Feature drift detection using the population stability index (PSI) over baseline deciles."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import is_finite
from martwright.operators.numbering import running_total

BINS = 10

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 1e-6


def _unpivot_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    numeric_df = df.select(
        *keep_cols, *(F.col(name).cast("double") for name in features)
    )
    unpivoted = numeric_df.unpivot(list(keep_cols), list(features), "feature", "value")
    return unpivoted.filter(is_finite(F.col("value")))


def decile_baseline(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact decile ``edges``, bin ``shares`` and ``baseline_count`` of each feature.

    Duplicate edges are merged. Bins include their upper edge, and a final bin holds the values
    above all edges. Null and non-finite values are skipped.
    """
    value_counts = _unpivot_features(df, features).groupBy("feature", "value").count()
    cumulative_df = running_total(
        value_counts, ["feature"], ["value"], F.col("count"), "reached"
    )
    # Small enough to broadcast: one row per requested feature.
    totals = cumulative_df.groupBy("feature").agg(
        F.sum("count").alias("baseline_count")
    )
    total = F.col("baseline_count")
    cumulative_count = F.col("reached")

    def get_decile(rank: Column) -> Column:
        return F.least(F.call_function("div", rank * BINS, total), F.lit(BINS - 1))

    is_edge = get_decile(cumulative_count) > get_decile(
        cumulative_count - F.col("count")
    )
    edges_df = (
        cumulative_df.join(F.broadcast(totals), "feature")
        .filter(is_edge)
        .groupBy("feature", "baseline_count")
        .agg(F.sort_array(F.collect_list(F.struct("value", "reached"))).alias("steps"))
    )
    upper = F.array_append("steps.reached", total)
    lower = F.array_prepend("steps.reached", 0)
    shares = F.zip_with(upper, lower, lambda end, start: (end - start) / total)
    return edges_df.select(
        "feature",
        F.col("steps.value").alias("edges"),
        shares.alias("shares"),
        "baseline_count",
    )


def population_stability(
    df: DataFrame,
    features: Sequence[str],
    period_col: str,
    baseline: DataFrame,
    threshold: float,
) -> DataFrame:
    """Compute ``live_count``, ``live_mean``, ``psi`` and ``drifted`` per period and feature."""
    # Small enough to broadcast: one row with at most nine edges per requested feature.
    bins = F.broadcast(baseline.filter(F.col("feature").isin(*features)))
    above_edge = [
        F.when(F.get("edges", n) < F.col("value"), 1).otherwise(0)
        for n in range(BINS - 1)
    ]
    counts = F.array(*(F.count_if(F.col("bin") == n) for n in range(BINS)))
    live_stats = (
        _unpivot_features(df, features, [period_col])
        .join(bins, "feature")
        .withColumn("bin", reduce(add, above_edge))
        .groupBy(period_col, "feature")
        .agg(
            F.count("*").alias("live_count"),
            F.avg("value").alias("live_mean"),
            counts.alias("n"),
        )
    )

    def compute_bin_psi(count: Column, share: Column) -> Column:
        actual = F.greatest(count / F.col("live_count"), F.lit(_MIN_SHARE))
        expected = F.greatest(share, F.lit(_MIN_SHARE))
        return (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(
        F.zip_with("n", "shares", compute_bin_psi), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        live_stats.join(bins, "feature")
        .select(
            period_col,
            "feature",
            "live_count",
            "live_mean",
            "baseline_count",
            psi.alias("psi"),
        )
        .withColumn("drifted", F.col("psi") > threshold)
    )
