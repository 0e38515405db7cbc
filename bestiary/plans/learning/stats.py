"""Models of the six main stats: k-means clustering of stat profiles and regression imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.concurrency import run_concurrently
from bestiary.operators.frames import create_local_df, create_empty_df
from bestiary.sources.inputs import read_input
from bestiary.sources.scratch import materialize, materialize_and_measure

NUM_MAIN_STATS = 6

# Stat values held out to evaluate imputation: those whose two ids differ by a multiple of 10.
HOLDOUT_VALUE_CONDITION = "pmod(creature_id, 10) = pmod(stat_id, 10)"

# k-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest cost.
KMEANS_SEEDS = (1, 2)

# Stats are integers, so a fit has converged once no centroid moves by more than one point.
KMEANS_TOLERANCE = 1.0


def get_main_stat_ids(creature_stat: DataFrame) -> list[int]:
    """Return the ids of the six stats with the most rows, breaking ties by lowest id."""
    stat_counts = (
        creature_stat.groupBy("stat_id").count().orderBy(F.desc("count"), "stat_id")
    )
    return [row.stat_id for row in stat_counts.take(NUM_MAIN_STATS)]


def build_stat_vectors(creature_stat: DataFrame, stat_ids: Sequence[int]) -> DataFrame:
    """Pivot ``stat_ids`` into per-creature arrays of current ``values`` and ``stored`` flags, in one aggregation."""
    order_keys = [f"if(stat_id = {stat_id}, id, NULL)" for stat_id in stat_ids]
    return creature_stat.groupBy("creature_id").agg(
        F.expr(
            f"array({', '.join(f'double(max_by(base_stat, {key}))' for key in order_keys)}) AS values"
        ),
        F.expr(
            f"array({', '.join(f'count({key}) > 0' for key in order_keys)}) AS stored"
        ),
    )


def cluster_stat_profiles(
    spark: SparkSession, data_dir: str, builds: int = 6
) -> DataFrame:
    """Group creatures with all six main stats into ``builds`` clusters by the shape and magnitude of those stats.

    A creature's feature vector is its current values, unscaled. The ``cluster`` labels are arbitrary.
    """
    creature_stat = read_input(spark, data_dir, "creature_stat")
    vectors = build_stat_vectors(creature_stat, get_main_stat_ids(creature_stat))
    complete_vectors = vectors.filter(f"size(array_compact(values)) = {NUM_MAIN_STATS}")
    points, metrics = materialize_and_measure(
        complete_vectors.selectExpr(
            "creature_id", "CAST(values AS array<double>) AS values"
        ),
        points="count(*)",
    )
    if not metrics["points"]:
        return create_empty_df(
            spark, "creature_id bigint, stat_total bigint, cluster int"
        )
    points = points.withColumn("features", array_to_vector("values"))
    kmeans = partial(
        KMeans, k=builds, maxIter=40, tol=KMEANS_TOLERANCE, predictionCol="cluster"
    )
    models = run_concurrently(
        spark, [partial(kmeans(seed=seed).fit, points) for seed in KMEANS_SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    total_sql = (
        "aggregate(values, 0L, (total, value) -> total + bigint(value)) AS stat_total"
    )
    return best_model.transform(points).selectExpr("creature_id", total_sql, "cluster")


def estimate_missing_stats(
    creature_stat: DataFrame, stat_ids: Sequence[int]
) -> DataFrame:
    """Estimate each creature's null or absent values for ``stat_ids`` from its observed values.

    The estimate is the conditional mean of a multivariate normal distribution, equivalent to least-squares regression
    on the observed stats. All regressions are derived from means and covariances computed in a single pass.
    """
    vectors = materialize(build_stat_vectors(creature_stat, stat_ids))
    indices = range(len(stat_ids))
    pairs = list(combinations_with_replacement(indices, 2))
    moments = vectors.selectExpr(
        f"array({', '.join(f'coalesce(avg(values[{i}]), 0)' for i in indices)}) AS means",
        f"array({', '.join(f'coalesce(covar_pop(values[{i}], values[{j}]), 0)' for i, j in pairs)}) AS covariances",
    ).first()
    covariance = np.zeros((len(stat_ids), len(stat_ids)))
    for (i, j), value in zip(pairs, moments.covariances):
        covariance[i, j] = covariance[j, i] = value

    regressions = create_local_df(
        vectors.sparkSession,
        _fit_regressions(np.array(moments.means), covariance, stat_ids),
        "known int, place int, stat_id bigint, intercept double, slopes array<double>",
    )
    known_mask_sql = " + ".join(f"nvl2(values[{i}], {1 << i}, 0)" for i in indices)
    estimate_sql = " + ".join(
        ["intercept", *(f"slopes[{i}] * coalesce(values[{i}], 0)" for i in indices)]
    )
    return (
        vectors.selectExpr("*", f"{known_mask_sql} AS known")
        .join(F.broadcast(regressions), "known")
        .selectExpr(
            "creature_id",
            "stat_id",
            "stored[place] AS is_stored",
            f"{estimate_sql} AS estimate",
        )
    )


def _fit_regressions(
    means: np.ndarray, covariance: np.ndarray, stat_ids: Sequence[int]
) -> list[tuple]:
    """Fit a regression for each bitmask of known stats and each stat missing from it (192 for six stats)."""
    # A matrix of pairwise covariances may not be positive definite, so clip its eigenvalues to a positive minimum.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    covariance = (
        eigenvectors * np.maximum(eigenvalues, max(eigenvalues.max(), 1) * 1e-3)
    ) @ eigenvectors.T
    rows = []
    for known_mask in range(2 ** len(stat_ids)):
        known = [index for index in range(len(stat_ids)) if known_mask >> index & 1]
        for index, stat_id in enumerate(stat_ids):
            if index not in known:
                slopes = np.zeros(len(stat_ids))
                slopes[known] = np.linalg.solve(
                    covariance[np.ix_(known, known)], covariance[known, index]
                )
                rows.append(
                    (
                        known_mask,
                        index,
                        stat_id,
                        float(means[index] - slopes @ means),
                        slopes.tolist(),
                    )
                )
    return rows


def impute_base_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each creature's missing main stats from its observed ones.

    A tenth of the stored values are held out from the model and also estimated, flagged as ``was_hidden``, so a run
    can be evaluated against them.
    """
    creature_stat = read_input(spark, data_dir, "creature_stat")
    stat_ids = get_main_stat_ids(creature_stat)
    if not stat_ids:
        return create_empty_df(
            spark,
            "creature_id bigint, stat_id bigint, was_hidden boolean, estimate double",
        )
    masked_stats = creature_stat.withColumn(
        "base_stat", F.expr(f"if({HOLDOUT_VALUE_CONDITION}, NULL, base_stat)")
    )
    return estimate_missing_stats(masked_stats, stat_ids).withColumnRenamed(
        "is_stored", "was_hidden"
    )
