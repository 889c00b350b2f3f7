"""Driving styles: k-means over the drivers' behaviour profiles.

A single k-means run can converge to a poor local optimum, so multiple runs start from different
k-means++ seeds. All runs share each pass over the profiles, which collects only per-cluster sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    log,
    max_by,
    sqrt,
)

from fleetgauge.functions.chance import hash_uniform
from fleetgauge.models.profiles import driver_profiles, squared_distance
from fleetgauge.plans.shipping import register_pickle_by_value
from fleetgauge.schema import BEHAVIOURS

register_pickle_by_value(__name__)

RUNS = 32
MAX_PASSES = 200

# A run has converged when a pass reduces its sum of squared distances by at most this fraction.
MIN_GAIN = 0.002


def style_clusters(records: DataFrame, num_styles: int = 4) -> DataFrame:
    """Return each driver's ``style`` and the ``distance`` to that style's mean profile."""
    clustered = with_style(driver_profiles(records).rows, num_styles)
    return clustered.select("driver_id", "records", "style", "distance")


def with_style(profiles: DataFrame, num_styles: int) -> DataFrame:
    """Add ``style`` and ``distance`` to driver profiles. Raise if k-means does not converge."""
    if profiles.isEmpty():
        return profiles.withColumns({"style": lit(0), "distance": lit(0.0)})
    centroids, means = _select_best_run(profiles, _init_centroids(profiles, num_styles))
    sq_distances = _squared_distances(centroids)
    style = (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")
    # Round for reproducibility, since the last digits depend on task completion order.
    distance = F.round(sqrt(_squared_distances(means)[col("style")]), 8)
    return profiles.withColumn("style", style).withColumn("distance", distance)


def _init_centroids(profiles: DataFrame, num_styles: int) -> np.ndarray:
    """Seed each run with k-means++, weighting drivers by squared distance to the nearest centroid.

    Random draws come from a hash of the driver ID, so they do not depend on partitioning.
    """
    centroids = np.empty((RUNS, 0, len(BEHAVIOURS)))
    for style in range(num_styles):
        draws = array(
            *(
                -log(hash_uniform("driver_id", lit(RUNS * style + n)))
                for n in range(RUNS)
            )
        )
        sampled = _sample_next_centroids(
            profiles.select(*BEHAVIOURS, draws.alias("luck")), centroids
        )
        centroids = np.concatenate([centroids, sampled[:, None]], axis=1)
    return centroids


def _sample_next_centroids(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch)
            draws = batch["luck"].flatten().to_numpy().reshape(-1, RUNS).T
            weights = _offsets(points, centroids).min(axis=2) if centroids.size else 1
            priorities = weights / np.maximum(draws, 1e-18)
            batch_best = {
                "priority": priorities.max(1),
                "point": list(points[priorities.argmax(1)]),
            }
            yield pa.record_batch({"run": np.arange(RUNS), **batch_best})

    candidates = profiles.mapInArrow(
        sample_candidates, "run bigint, priority double, point array<double>"
    )
    best = candidates.groupBy("run").agg(max_by("point", "priority")).collect()
    return np.array([point for _, point in sorted(best)])


def _select_best_run(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means; return the centroids and means with fewest empty clusters, then lowest cost."""
    candidates = []
    for _ in range(MAX_PASSES):
        sums = _cluster_sums(profiles, centroids)
        cluster_sizes = sums[..., :1]
        cost = sums[..., 1].sum(axis=1)
        means = np.where(
            cluster_sizes > 0, sums[..., 2:] / np.maximum(cluster_sizes, 1), centroids
        )
        gain = (cluster_sizes * (means - centroids) ** 2).sum(axis=(1, 2))
        num_empty = (cluster_sizes == 0).sum(axis=(1, 2))
        candidates += zip(num_empty, np.round(cost - gain, 4), centroids, means)
        if (gain <= MIN_GAIN * np.maximum(cost, 1e-9)).all():
            return min(candidates, key=lambda candidate: candidate[:2])[2:]
        centroids = means
    raise RuntimeError(f"The styles did not settle within {MAX_PASSES} passes.")


def _cluster_sums(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the driver count, squared distance sum and profile sum for each run and style."""
    shape = (*centroids.shape[:2], 2 + len(BEHAVIOURS))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for points in map(_points, batches):
            for run, sq_distances in enumerate(_offsets(points, centroids)):
                one_hot = np.eye(shape[1])[sq_distances.argmin(axis=1)].T
                sums[run] += (
                    one_hot
                    @ np.c_[np.ones(len(points)), sq_distances.min(axis=1), points]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = profiles.select(*BEHAVIOURS).mapInArrow(
        sum_partition, "cell bigint, part double"
    )
    return np.array(sorted(partial_sums.groupBy("cell").sum("part").collect()))[
        :, 1
    ].reshape(shape)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in BEHAVIOURS])


def _offsets(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances indexed by run, point and centroid."""
    return np.array(
        [
            ((points[:, None] - run_centroids) ** 2).sum(axis=2)
            for run_centroids in centroids
        ]
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    return array(*map(squared_distance, centroids))
