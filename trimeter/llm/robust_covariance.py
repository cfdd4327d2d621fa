"""Per-group minimum covariance determinant (MCD) estimation using only joins and aggregations.

A group's estimate is the mean and covariance of the most concentrated half of its points. From two deterministic
initial estimates, concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) refit on the half nearest to the
current estimate until the determinant converges; the better result is then reweighted. Ridge regularization keeps
the covariance invertible when a feature is constant on that subset (Boudt et al., 2020).

Each iteration scans all points but never sorts or collects a group: moments are aggregated into narrow distance
buckets, and the nearest buckets are summed. An estimates DataFrame has one row per ``cohort`` (the grouping key),
with the arrays ``centre`` and ``precision`` (the inverse covariance in row-major order).
"""

import math
from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, floor, least, lit, log, sqrt

from trimeter.plans.scratch import materialize, working_tables
from trimeter.plans.skew import join_summary

# Squared distances are bucketed on a log scale, 6% per bucket. The bucket at the support boundary is weighted pro rata.
BANDS_PER_LOG_UNIT = 16

# Stop iterating when no group's log determinant improves on its minimum by more than this. The ridge gives the
# determinant a lower bound, which guarantees termination.
TOLERANCE = 0.01

REWEIGHTING_QUANTILE = 0.975
GROUPS_PER_TASK = 1000

_INITIAL_ESTIMATORS_SQL = "explode(array('median', 'mean'))"


def add_robust_distances(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = 0.5
) -> DataFrame:
    """Add a ``distance`` column with each point's Mahalanobis distance from its group's robust estimate.

    ``points`` must have a non-null ``cohort`` and finite features ``x0``, ``x1``, ..., and should be cheap to rescan.
    ``min_stddevs`` is the minimum standard deviation of each feature, and ``support_fraction`` is the fraction of each
    group assumed to be inliers. A single-point group is centred on that point.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError(
            f"support must be at least 0.5 and below 1, got {support_fraction!r}"
        )
    if not min_stddevs or min(min_stddevs) <= 0:
        raise ValueError(f"every feature needs a positive floor, got {min_stddevs!r}")
    model = _RobustCovarianceModel(min_stddevs, support_fraction)
    estimates = model.fit(points.select("cohort", *(f"x{i}" for i in model.axes)))
    distance = sqrt(model.squared_distance).alias("distance")
    return join_summary(points, estimates, ["cohort"], "n").select(
        *points.columns, distance
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the lower incomplete gamma function."""
    shape, half = dof / 2, value / 2
    terms = (
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(int(value) + 60)
    )
    return math.fsum(terms) if value > 0 else 0.0


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class _RobustCovarianceModel:
    def __init__(self, min_stddevs: Sequence[float], support_fraction: float):
        self.floors = min_stddevs
        self.support = support_fraction
        self.size = len(min_stddevs)
        self.axes = range(self.size)
        self.pairs = list(combinations_with_replacement(self.axes, 2))
        self.terms = {"weight": "1D"} | {f"sum{i}": f"x{i}" for i in self.axes}
        self.terms |= {f"sum{i}_{j}": f"x{i} * x{j}" for i, j in self.pairs}
        self.moments = [
            expr(f"sum({term}) AS {name}") for name, term in self.terms.items()
        ]
        products = (
            f"{1 if i == j else 2} * precision[{i * self.size + j}] * (x{i} - centre[{i}]) * (x{j} - centre[{j}])"
            for i, j in self.pairs
        )
        self.squared_distance = expr(f"greatest({' + '.join(products)}, 0D)")

    def fit(self, points: DataFrame) -> DataFrame:
        trial_points = points.withColumn("start", expr(_INITIAL_ESTIMATORS_SQL))
        with working_tables(points.sparkSession) as store:
            estimates = store(self._starts(points))
            n_partitions = estimates.count() // GROUPS_PER_TASK + 1
            while True:
                estimates = store(
                    self._concentrate(trial_points, estimates).coalesce(n_partitions)
                )
                if estimates.filter(
                    f"log_det < lowest_log_det - {TOLERANCE}"
                ).isEmpty():
                    break
            rank = expr(
                "row_number() OVER (PARTITION BY cohort ORDER BY round(log_det, 9), start)"
            )
            best = store(
                estimates.withColumn("place", rank)
                .filter("place = 1")
                .coalesce(n_partitions)
            )
            return materialize(
                self._reweight(points, best).coalesce(n_partitions), "robust-estimates"
            )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates per group: medians with interquartile ranges, and sample mean and covariance."""
        quartiles = (
            expr(f"approx_percentile(x{i}, array(0.25, 0.5, 0.75)) AS q{i}")
            for i in self.axes
        )
        summary = points.groupBy("cohort").agg(
            count("*").alias("n"), *self.moments, *quartiles
        )
        medians = f"array({', '.join(f'q{i}[1]' for i in self.axes)})"
        iqr_covariance = self._matrix(
            lambda i, j: f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
        )
        mean, covariance = self._mean_and_covariance(scale=1)
        exprs = (
            f"if(start = 'mean', {mean}, {medians})",
            f"if(start = 'mean', {covariance}, {iqr_covariance})",
        )
        initial = self._estimates(
            summary.withColumn("start", expr(_INITIAL_ESTIMATORS_SQL)),
            ["cohort", "start", "n"],
            *exprs,
        )
        # Initial estimates are not fitted on a support subset, so their determinants are not a convergence baseline.
        return initial.withColumns(
            dict.fromkeys(["log_det", "lowest_log_det"], lit(math.inf))
        )

    def _concentrate(self, trial_points: DataFrame, estimates: DataFrame) -> DataFrame:
        keys = ["cohort", "start", "n", "lowest_log_det"]
        estimates = estimates.withColumn(
            "lowest_log_det", least("lowest_log_det", "log_det")
        )
        joined = join_summary(trial_points, estimates, keys[:2], "n")
        bucket = floor(log(self.squared_distance + 1e-9) * BANDS_PER_LOG_UNIT).alias(
            "band"
        )
        preceding_weight = (
            "sum(weight) OVER (PARTITION BY cohort, start ORDER BY band) - weight"
        )
        fraction = expr(
            f"least((floor(n * {self.support}D) + 1 - ({preceding_weight})) / weight, 1)"
        )
        selected = (
            joined.groupBy(*keys, bucket)
            .agg(*self.moments)
            .withColumn("share", fraction)
            .filter("share > 0")
        )
        sums = selected.groupBy(*keys).agg(
            *(expr(f"sum(share * {name}) AS {name}") for name in self.terms)
        )
        return self._estimates(
            sums, keys, *self._mean_and_covariance(self._unbiasing(self.support))
        )

    def _reweight(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Refit on all inliers to recover the statistical efficiency lost by fitting on a subset."""
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, self.size)
        inliers = join_summary(points, estimates, ["cohort"], "n").filter(
            self.squared_distance <= cutoff
        )
        sums = inliers.groupBy("cohort", "n").agg(*self.moments)
        return self._estimates(
            sums,
            ["cohort", "n"],
            *self._mean_and_covariance(self._unbiasing(REWEIGHTING_QUANTILE)),
        )

    def _unbiasing(self, fraction: float) -> float:
        """Return the consistency factor for a covariance fitted on the central ``fraction`` of normal data."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self.size), self.size + 2
        )

    def _mean_and_covariance(self, scale: float) -> tuple[str, str]:
        mean = f"array({', '.join(f'sum{i} / weight' for i in self.axes)})"
        return mean, self._matrix(
            lambda i, j: f"{scale}D * (sum{i}_{j} - sum{i} * sum{j} / weight) / weight"
        )

    def _matrix(self, cell_sql: Callable[[int, int], str]) -> str:
        """Build the SQL for a symmetric matrix in row-major order, with the ridge added to the diagonal."""
        indices = map(sorted, product(self.axes, self.axes))
        cells = (
            f"{cell_sql(i, j)} + {self.floors[i] ** 2}D" if i == j else cell_sql(i, j)
            for i, j in indices
        )
        return f"array({', '.join(cells)})"

    def _estimates(
        self, df: DataFrame, keys: list[str], centre: str, covariance: str
    ) -> DataFrame:
        """Select ``keys``, ``centre``, ``precision`` and ``log_det`` for each row.

        The covariance is inverted by in-place Gauss-Jordan elimination over each axis ``k``. The determinant is the
        product of the pivots.
        """
        row = f"(i div {self.size})"
        column = f"(i % {self.size})"
        pivot = f"m.precision[k * {self.size + 1}]"
        eliminated = f"""CASE
            WHEN {row} = k THEN if({column} = k, 1, cell) / {pivot}
            WHEN {column} = k THEN -cell / {pivot}
            ELSE cell - m.precision[i - {column} + k] * m.precision[k * {self.size} + {column}] / {pivot} END"""
        step = f"struct(transform(m.precision, (cell, i) -> {eliminated}) precision, m.log_det + ln({pivot}) log_det)"
        initial = f"struct({covariance} precision, 0D log_det)"
        inverse = (
            f"aggregate(sequence(0, {self.size - 1}), {initial}, (m, k) -> {step})"
        )
        return df.selectExpr(*keys, f"{centre} AS centre", f"inline(array({inverse}))")
