"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The concentration steps of Rousseeuw and Van Driessen (Technometrics, 1999) run from two initial
subsets: the rows nearest to a group's medians, and all of its rows. Outliers rarely trap both runs
in a local optimum, and the result with the smaller determinant is used. Each step aggregates
moments into narrow distance bins, so the nearest rows are selected from a few hundred partial sums
and no task has to hold an entire group.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.operators.joins import BROADCAST_LIMIT_BYTES
from natledger.session import Materializer

MAX_STEPS = 20
# Iteration stops once no group's determinant changes by more than this fraction.
TOLERANCE = 0.001
BINS_PER_DOUBLING = 16

_ESTIMATE_SCHEMA = """group long, start string, centre array<double>, whitening array<double>,
    log_det double, gain double, size long"""
_NORMAL_IQR = 1.349


def compute_robust_distances(
    df: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float,
    materialize: Materializer,
    parent_cols: Sequence[str] = (),
    prior_size: int = 0,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add each ``vector``'s squared Mahalanobis ``distance`` from its ``group``'s MCD estimate.

    The support is the ``support_fraction`` of the group with the smallest covariance determinant
    found. Rows tied at its boundary get equal fractional weights. ``std_floors`` are standard
    deviations added to each feature, so that a feature that is constant within the support does not
    make the covariance singular.

    ``parent_cols`` names the columns of the groups that contain ``group``, coarsest first; ids must
    be unique across levels. The estimate from a group's n rows is shrunk towards its parent's, with
    weights n^2 and ``prior_size``^2. Squaring prevents a lone outlier from masking itself.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("the support must be at least 0.5 and less than 1")
    levels = F.posexplode(F.array(*parent_cols, "group")).alias("level", "group")
    exploded_df = df.select("vector", levels)
    estimates = materialize(_estimate_from_quartiles(exploded_df, std_floors))
    can_broadcast = (
        estimates.count() * 8 * (len(std_floors) + 4) ** 2 <= BROADCAST_LIMIT_BYTES
    )
    tril_pairs = list(zip(*np.tril_indices(len(std_floors))))

    def with_distance(df: DataFrame, estimates: DataFrame) -> DataFrame:
        terms: list[list[str]] = [[] for _ in std_floors]
        for index, (i, j) in enumerate(tril_pairs):
            terms[i].append(f"whitening[{index}] * (vector[{j}] - centre[{j}])")
        distance_expr = " + ".join(f"pow({' + '.join(row)}, 2)" for row in terms)
        joined = df.join(
            estimates.hint("broadcast" if can_broadcast else "merge"), "group"
        )
        return joined.withColumn("distance", F.expr(distance_expr))

    sums = F.array(
        *(F.expr(f"sum(vector[{i}])") for i in range(len(std_floors)))
    ).alias("sums")
    products = F.array(
        *(F.expr(f"sum(vector[{i}] * vector[{j}])") for i, j in tril_pairs)
    )
    distance_bin = F.floor(BINS_PER_DOUBLING * F.log2(1 + F.col("distance"))).alias(
        "bin"
    )
    for _ in range(max_steps):
        bins = with_distance(exploded_df, estimates).groupBy(
            "group", "start", "log_det", distance_bin
        )
        bins = bins.agg(F.count("*").alias("count"), sums, products.alias("products"))
        estimates = materialize(
            bins.groupBy("group", "start").applyInArrow(
                lambda group_bins: _run_concentration_step(
                    group_bins, std_floors, support_fraction
                ),
                _ESTIMATE_SCHEMA,
            )
        )
        if estimates.filter(F.abs("gain") > TOLERANCE).isEmpty():
            break
    else:
        max_change = estimates.agg(F.max(F.abs("gain"))).first()[0]
        warnings.warn(
            f"after {max_steps} steps a group's log determinant still changes by {max_change}"
        )
    best = F.min_by(
        F.struct("centre", "whitening"), F.struct("log_det", "start")
    ).alias("best")
    estimates = estimates.groupBy("group").agg(best, F.max("size").alias("size"))
    hierarchy = (
        df.select(*parent_cols, "group")
        .distinct()
        .select(F.col("group").alias("own"), levels)
    )
    level_estimate = F.struct("level", "size", "best.centre", "best.whitening")
    hierarchy = hierarchy.join(estimates, "group").groupBy("own")
    estimates = hierarchy.agg(
        F.sort_array(F.collect_list(level_estimate)).alias("chain")
    ).mapInArrow(
        lambda batches: _shrink_estimates(
            batches, len(parent_cols) + 1, len(std_floors), prior_size
        ),
        "group long, centre array<double>, whitening array<double>",
    )
    return with_distance(df, materialize(estimates)).select(*df.columns, "distance")


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    total = term = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    while term > 1e-17 * total:
        shape += 1
        term *= half_value / shape
        total += term
    return total


def _estimate_from_quartiles(df: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Compute each group's initial estimates from its medians and interquartile ranges.

    Rounding bounds the number of distinct values an exact percentile keeps, at any group size.
    """
    rounded = [
        f"round(vector[{i}] / {floor / 4}D) * {floor / 4}D"
        for i, floor in enumerate(std_floors)
    ]
    quartiles = [F.percentile(F.expr(expr), [0.25, 0.5, 0.75]) for expr in rounded]
    stds = [(q[2] - q[0]) / _NORMAL_IQR for q in quartiles]
    scales = [1 / F.hypot(std, floor) for std, floor in zip(stds, std_floors)]
    diagonal = [
        scales[i] if i == j else F.lit(0.0)
        for i, j in zip(*np.tril_indices(len(rounded)))
    ]
    return df.groupBy("group").agg(
        F.array(*(q[1] for q in quartiles)).alias("centre"),
        F.array(diagonal).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
        F.explode(F.lit(["medians", "all"])).alias("start"),
    )


def _run_concentration_step(
    bins: pa.Table, std_floors: Sequence[float], support_fraction: float
) -> pa.Table:
    """Compute one group's next estimate from its per-bin sums."""
    bins = bins.sort_by("bin")
    n_features = len(std_floors)
    counts = bins["count"].to_numpy()
    tril = np.tril_indices(n_features)
    if bins["start"][0].as_py() == "all" and bins["log_det"][0].as_py() == math.inf:
        support_fraction = 1.0
    support_size = support_fraction * counts.sum()
    weights = (
        np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1) / support_size
    )
    centre = weights @ np.array(bins["sums"].to_pylist())
    moments = np.zeros((n_features, n_features))
    moments[tril] = moments.T[tril] = weights @ np.array(bins["products"].to_pylist())
    # Consistency correction: truncating a normal distribution scales its covariance by this factor.
    correction = (
        _chi_square_cdf(
            chi_square_quantile(support_fraction, n_features), n_features + 2
        )
        / support_fraction
    )
    covariance = (moments - np.outer(centre, centre)) / correction + np.diag(
        np.square(std_floors)
    )
    cholesky_factor = np.linalg.cholesky(covariance)
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    estimate = {
        "group": bins["group"][0].as_py(),
        "start": bins["start"][0].as_py(),
        "centre": centre,
        "whitening": np.linalg.inv(cholesky_factor)[tril],
        "log_det": log_det,
        "gain": bins["log_det"][0].as_py() - log_det,
        "size": int(counts.sum()),
    }
    return pa.Table.from_pylist([estimate])


def _shrink_estimates(
    batches: Iterator[pa.RecordBatch], n_levels: int, n_features: int, prior_size: int
) -> Iterator[pa.RecordBatch]:
    """Shrink each group's mean and covariance towards its ancestors' using a weighted mixture."""
    tril = np.tril_indices(n_features)
    for batch in filter(len, batches):
        estimates = batch["chain"].flatten()
        shape = (len(batch), n_levels, -1)
        sizes = estimates.field("size").to_numpy().reshape(shape)
        centres = estimates.field("centre").flatten().to_numpy().reshape(shape)
        whitenings = np.zeros((len(batch), n_levels, n_features, n_features))
        whitenings[..., *tril] = (
            estimates.field("whitening").flatten().to_numpy().reshape(shape)
        )
        cholesky_factors = np.linalg.inv(whitenings)
        covariances = cholesky_factors @ cholesky_factors.swapaxes(-1, -2)
        centre = centres[:, 0]
        covariance = covariances[:, 0]
        for level in range(1, n_levels):
            weight = 1 / (1 + (prior_size / sizes[:, level]) ** 2)
            delta = centres[:, level] - centre
            centre = centre + weight * delta
            weight = weight[:, None]
            between_cov = weight * (1 - weight) * delta[:, :, None] * delta[:, None]
            covariance = (
                weight * covariances[:, level] + (1 - weight) * covariance + between_cov
            )
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))[:, *tril]
        yield pa.RecordBatch.from_pydict(
            {
                "group": batch["own"],
                "centre": centre.tolist(),
                "whitening": whitening.tolist(),
            }
        )
