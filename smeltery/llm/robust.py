"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999). Each
concentration step (C-step) refits on the half of a group that is nearest under the current estimate, which never
increases the determinant. The centre is initialized to the coordinate-wise medians.

Each step is a single aggregation over all vectors, summing moments per group and narrow distance bin (``shell``). The
nearest half is then the closest bins plus a fraction of the next. Fitting a group needs only these sums, not its rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    floor,
    lit,
    log2,
    percentile,
    posexplode,
    rint,
    sort_array,
    struct,
)

from smeltery.llm.rows import broadcast_if_small
from smeltery.operators.frames import pin

_SHELLS_PER_DOUBLING = 16
_GROUPS_PER_TASK = 10_000
_MAX_ITERATIONS = 30

# Stop iterating once no group's log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _chi_square_probability(value: float, dimensions: int) -> float:
    variance = 2 / (9 * dimensions)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf(
        (value / dimensions) ** (1 / 3)
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, using the row's ``centre`` and ``whitening``."""
    upper_entries = list(enumerate(zip(*np.triu_indices(dimensions))))
    whitened_exprs = (
        " + ".join(
            f"whitening[{index}] * (vector[{j}] - centre[{j}])"
            for index, (i, j) in upper_entries
            if i == row
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def fit_minimum_covariance(
    vectors: DataFrame, dimensions: int, min_stddev: float
) -> DataFrame:
    """Fit each group's ``centre`` and ``whitening`` from rows of ``group`` (a long) and ``vector``.

    ``whitening`` is the upper triangle of the Cholesky factor of the inverse covariance. The covariance is scaled for
    consistency with normal data, and has a standard deviation of at least ``min_stddev`` in every direction.
    """
    upper_indices = list(zip(*np.triu_indices(dimensions)))
    initial_whitening = lit([float(i == j) / min_stddev for i, j in upper_indices])
    estimates = pin(
        _approximate_medians(vectors, min_stddev / 4).withColumns(
            {"whitening": initial_whitening, "volume": lit(math.inf)}
        )
    )
    num_partitions = math.ceil(estimates.count() / _GROUPS_PER_TASK) or 1

    products = [
        *(f"vector[{axis}]" for axis in range(dimensions)),
        *(f"vector[{i}] * vector[{j}]" for i, j in upper_indices),
    ]
    moments = F.expr(
        f"array(double(count(*)), {', '.join(f'sum({product})' for product in products)})"
    )
    distance_bin = floor(
        log2(squared_distance(dimensions) + 1e-3) * _SHELLS_PER_DOUBLING
    )

    def run_concentration_step(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_moments = (
                np.array(group.values.field("moments").flatten())
                for group in batch["shells"]
            )
            fits = [
                _fit_nearest_half(
                    sums.reshape(-1, len(products) + 1), dimensions, min_stddev
                )
                for sums in group_moments
            ]
            centre, whitening, log_det = map(list, zip(*fits))
            fitted = {
                "group": batch["group"],
                "centre": centre,
                "whitening": whitening,
                "volume": log_det,
            }
            yield pa.record_batch(
                fitted | {"gain": batch["volume"].to_numpy() - log_det}
            )

    schema = "group long, centre array<double>, whitening array<double>, volume double, gain double"
    for _ in range(_MAX_ITERATIONS):
        joined = vectors.join(
            broadcast_if_small(estimates, row_bytes=8 * (dimensions + 2) ** 2), "group"
        )
        bin_moments = joined.groupBy(
            "group", "volume", distance_bin.alias("shell")
        ).agg(moments.alias("moments"))
        sorted_bins = array_sort(collect_list(struct("shell", "moments"))).alias(
            "shells"
        )
        estimates = pin(
            bin_moments.groupBy("group", "volume")
            .agg(sorted_bins)
            .coalesce(num_partitions)
            .mapInArrow(run_concentration_step, schema)
        )
        if estimates.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    return estimates.select("group", "centre", "whitening")


def _approximate_medians(vectors: DataFrame, bin_width: float) -> DataFrame:
    """Return each group's coordinate-wise medians as ``centre``, from a histogram with the given ``bin_width``."""
    values = vectors.select("group", posexplode("vector").alias("axis", "value"))
    histogram = values.groupBy(
        "group", "axis", (rint(col("value") / bin_width) * bin_width).alias("value")
    ).count()
    medians = histogram.groupBy("group", "axis").agg(
        percentile("value", 0.5, col("count")).alias("median")
    )
    sorted_by_axis = sort_array(collect_list(struct("axis", "median")))
    return medians.groupBy("group").agg(sorted_by_axis["median"].alias("centre"))


def _fit_nearest_half(
    bin_moments: np.ndarray, dimensions: int, min_stddev: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return centre, whitening and log-determinant from per-bin counts, sums and product sums, nearest bin first."""
    counts = bin_moments[:, 0]
    upper_indices = np.triu_indices(dimensions)
    support_size = min(counts.sum(), (counts.sum() + dimensions + 1) // 2)
    means = (
        np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        @ bin_moments[:, 1:]
        / support_size
    )
    centre = means[:dimensions]
    second_moments = np.zeros((dimensions, dimensions))
    second_moments[upper_indices] = means[dimensions:]
    variances, eigenvectors = np.linalg.eigh(
        second_moments - np.outer(centre, centre), UPLO="U"
    )

    support_fraction = support_size / counts.sum()
    if support_fraction < 1:
        variances *= support_fraction / _chi_square_probability(
            chi_square_quantile(support_fraction, dimensions), dimensions + 2
        )
    variances = np.maximum(variances, min_stddev**2)
    return (
        centre,
        np.linalg.cholesky(eigenvectors / variances @ eigenvectors.T).T[upper_indices],
        float(np.log(variances).sum()),
    )
