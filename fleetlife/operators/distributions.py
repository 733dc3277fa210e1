"""Histograms, kernel density curves and the distance between two distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages
from fleetlife.functions.values import finite, aliased_columns
from fleetlife.operators.lifecycle import with_life_stage, with_lifetime, with_rul
from fleetlife.operators.units import build_lifetime_lookup, unit_lifetimes
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.features import feature_name_expr, to_long
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.quantiles import count_values
from fleetlife.plans.sizing import parallelism
from fleetlife.schema import MEASUREMENTS, SETTINGS

LIFETIME_BINS = 15
BINS = 30
CURVE_POINTS = 200
STAGE_HISTOGRAM_SENSOR = "sensor_11"

# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak.
_KERNEL_RADIUS = 12

_CURVE_KEYS = ("dataset", "feature")


class Distributions:
    """Value counts of ``x`` per group, computed once and shared by histograms and density curves.

    ``values`` must also have a ``bins`` column with the number of histogram bins for each group.
    """

    def __init__(self, values: DataFrame, by: Sequence[str] = _CURVE_KEYS) -> None:
        self.by, keys = list(by), [*by, "bins"]
        counts = count_values(values.filter("x IS NOT NULL"), keys).rows
        std = f"sqrt(try_divide({moments.weighted_scatter('x', 'x')}, sum(n) - 1))"
        agg_cols = aliased_columns(
            n_distinct="count(1)",
            n_values="sum(n)",
            a="min(x)",
            b="max(x)",
            bandwidth=bandwidth_expr(std, "sum(n)"),
        )
        self._groups = Lookup(
            counts.groupBy(*keys).agg(*agg_cols), keys, matches="n_distinct"
        )
        self._counts = self._groups.join(counts, identity=["x"])

    def histograms(self) -> DataFrame:
        """Compute an equal-width histogram for each group, from its minimum to its maximum.

        Every bin includes ``lo``, and only the last includes ``hi``. The range of a constant
        group is padded by 0.5 on both sides, and empty bins appear with ``n`` = 0.
        """

        def edge_expr(index: str) -> str:
            return f"if({index} = bins, b, a + ({index}) * ((b - a) / bins))"

        # Rounding can put a boundary value in the wrong bin, so check the index against the edges.
        estimated_bin = (
            "int(least(floor(try_divide(x - a, b - a) * bins), bins - 1)) AS guess"
        )
        corrected_bin = f"""
            CASE
                WHEN x < {edge_expr("guess")} THEN guess - 1
                WHEN guess < bins - 1 AND x >= {edge_expr("guess + 1")} THEN guess + 1
                ELSE guess
            END AS bin"""
        group_cols = [*self.by, "bins", "a", "b"]
        range_exprs = [
            *self.by,
            "bins",
            "if(a = b, a - 0.5D, a) AS a",
            "if(a = b, b + 0.5D, b) AS b",
        ]
        binned = self._counts.selectExpr(*range_exprs, "x", "n").selectExpr(
            "*", estimated_bin
        )
        empty_bins = self._groups.table.selectExpr(
            *range_exprs, "explode(sequence(0, bins - 1))", "0L"
        )
        return (
            binned.selectExpr(*group_cols, corrected_bin, "n")
            .union(empty_bins)
            .groupBy(*group_cols, "bin")
            .agg(*aliased_columns(n="sum(n)"))
            .selectExpr(
                *self.by,
                "bin",
                f"{edge_expr('bin')} AS lo",
                f"{edge_expr('bin + 1')} AS hi",
                "n",
            )
        )

    def density_curves(self, n_points: int = CURVE_POINTS) -> DataFrame:
        """Evaluate each group's exact Gaussian kernel ``density`` at evenly spaced points.

        ``scaled_count`` is the density scaled to overlay the histogram. Groups with fewer than
        two distinct values are omitted.
        """
        kernels = self._counts.filter("a < b").selectExpr(
            "*", "x AS kernel", "bandwidth AS width"
        )
        curves = sum_kernels(
            kernels, self._groups.table.filter("a < b"), self._groups.keys, n_points
        )
        scaled_count = "density * n_values * (b - a) / bins AS scaled_count"
        return curves.selectExpr(*self.by, "point", "x", "density", scaled_count)


def feature_values(
    df: DataFrame, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Unpivot ``features`` into the long format that :class:`Distributions` expects."""
    values = to_long(df, features, ["dataset"])
    return values.selectExpr(
        "dataset", feature_name_expr(features), "x", _bins_expr(bins)
    )


def lifetime_histogram(readings: DataFrame, bins: int = LIFETIME_BINS) -> DataFrame:
    """Compute the histogram of unit lifetimes for each dataset."""
    values = feature_values(unit_lifetimes(readings), ["lifetime"], bins)
    return Distributions(values, ["dataset"]).histograms()


def rul_histogram(readings: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute the histogram of remaining life over each dataset's readings."""
    values = feature_values(with_rul(readings), ["rul"], bins)
    return Distributions(values, ["dataset"]).histograms()


def setting_histograms(
    readings: DataFrame, settings: Sequence[str] = SETTINGS, bins: int = BINS
) -> DataFrame:
    """Compute one histogram per dataset and operating setting."""
    return Distributions(feature_values(readings, settings, bins)).histograms()


def stage_histograms(
    readings: DataFrame,
    sensor: str = STAGE_HISTOGRAM_SENSOR,
    bins: int = BINS,
    stages: LifeStages = DEFAULT_STAGES,
    *,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Compute a sensor's histogram per dataset and life stage, each with its own bin edges."""
    staged = with_life_stage(readings, stages, stored_lifetime=stored_lifetime)
    values = staged.selectExpr(
        "dataset", "life_stage", f"{finite(sensor)} AS x", _bins_expr(bins)
    )
    group_cols = ["dataset", "life_stage"]
    return Distributions(
        values.filter("life_stage IS NOT NULL"), group_cols
    ).histograms()


def life_distributions(
    labelled: DataFrame, lifetimes: DataFrame, features: Sequence[str] = ()
) -> Distributions:
    """Build the distributions of unit ``lifetime`` and of per-reading ``rul`` and ``features``."""
    lifetime_values = feature_values(lifetimes, ["lifetime"], LIFETIME_BINS)
    return Distributions(
        lifetime_values.unionByName(feature_values(labelled, ["rul", *features]))
    )


def density_curve(
    readings: DataFrame,
    settings: Sequence[str] = SETTINGS,
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute density curves for the lifetime, remaining-life and setting histograms in one job."""
    lifetimes = build_lifetime_lookup(readings)
    labelled = with_rul(with_lifetime(readings, lifetimes), stored_lifetime=True)
    return life_distributions(labelled, lifetimes.table, settings).density_curves(
        n_points
    )


def bandwidth_expr(std: str, n: str) -> str:
    """Build the SQL expression for the kernel bandwidth, using Scott's rule."""
    return f"{std} * power({n}, -0.2D)"


def sum_kernels(
    kernels: DataFrame,
    curves: DataFrame,
    keys: Sequence[str],
    n_points: int,
    radius: int = _KERNEL_RADIUS,
) -> DataFrame:
    """Sum Gaussian kernels (weight ``n``, centre ``x``, bandwidth ``width``) on each curve's grid.

    Both tables have each curve's ``n_values`` and its range from ``a`` to ``b``. The ``kernel``
    column identifies a kernel within its curve. Each kernel is evaluated only at grid points
    within ``radius`` bandwidths of its centre, and bandwidths shrink as the data grows.
    """
    if n_points < 2:
        raise ValueError("a curve needs at least two points")
    max_index = n_points - 1
    grid_x = f"a + point * (b - a) / {max_index}"
    start_index = (
        f"greatest(floor((x - {radius} * width - a) / (b - a) * {max_index}), 0)"
    )
    end_index = (
        f"least(ceil((x + {radius} * width - a) / (b - a) * {max_index}), {max_index})"
    )
    distance = f"try_divide({grid_x} - x, width)"
    # The input is small but compute-heavy, so repartition explicitly to prevent AQE coalescing.
    sums = (
        kernels.repartition(parallelism(kernels.sparkSession), *keys, "kernel")
        .selectExpr(
            "*", f"explode(sequence(int({start_index}), int({end_index}))) AS point"
        )
        .selectExpr(
            *keys, "point", "try_divide(n, width) AS height", f"{distance} AS z"
        )
        .groupBy(*keys, "point")
        .agg(*aliased_columns(total="sum(height * exp(-0.5D * z * z))"))
    )
    grid = curves.selectExpr("*", f"explode(sequence(0, {max_index})) AS point")
    return grid.join(sums, [*keys, "point"], "left").selectExpr(
        *keys,
        "point",
        f"{grid_x} AS x",
        "coalesce(total, 0D) / (n_values * sqrt(2 * pi())) AS density",
        "n_values",
        "a",
        "b",
    )


def train_test_shift(
    train: DataFrame, test: DataFrame, features: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Compare train and test features by count, mean and exact Kolmogorov-Smirnov distance ``ks``.

    Only datasets with rows in both tables are included.
    """
    keys = ["dataset", "position"]
    combined = train.selectExpr("dataset", *features, "true AS is_train").unionByName(
        test.selectExpr("dataset", *features, "false AS is_train")
    )
    counts = (
        to_long(combined, features, ["dataset", "is_train"])
        .groupBy(*keys, "x")
        .agg(
            *aliased_columns(
                train_rows="count_if(is_train)", test_rows="count_if(NOT is_train)"
            )
        )
        .selectExpr(
            "*",
            "if(x IS NULL, 0, train_rows) AS n_train",
            "if(x IS NULL, 0, test_rows) AS n_test",
        )
    )

    def ecdf_expr(count_col: str) -> str:
        return f"try_divide({count_col}_before + {count_col}, {count_col}_total)"

    def mean_expr(count_col: str) -> str:
        return moments.weighted_mean(f"if({count_col} > 0, x, NULL)", count_col)

    agg_cols = aliased_columns(
        n_train="sum(n_train)",
        n_test="sum(n_test)",
        train_mean=mean_expr("n_train"),
        test_mean=mean_expr("n_test"),
        ks=f"max(abs({ecdf_expr('n_train')} - {ecdf_expr('n_test')}))",
        in_both="sum(train_rows) > 0 AND sum(test_rows) > 0",
    )
    cumulative_counts = split_groups(
        materialize(counts), keys, ["x"]
    ).with_running_sums("n_train", "n_test")
    return (
        cumulative_counts.result()
        .groupBy(*keys)
        .agg(*agg_cols)
        .filter("in_both")
        .selectExpr(
            "dataset",
            feature_name_expr(features),
            "n_train",
            "n_test",
            "train_mean",
            "test_mean",
            "ks",
        )
    )


def _bins_expr(bins: int) -> str:
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    return f"{bins} AS bins"
