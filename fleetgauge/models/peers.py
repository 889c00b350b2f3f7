"""Approximate nearest-neighbour search over behaviour profiles, linear in the number of drivers.

Profiles are sorted along several randomly rotated Z-order curves, which mostly preserve locality.
Each curve is split into equal-sized blocks, a task finds the nearest peers within each block, and
the closest candidates across all curves are kept. Blocks are split by row count, so many identical
profiles cannot skew a block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    floor,
    least,
    lit,
    pandas_udf,
    posexplode,
    struct,
)

from fleetgauge.models.profiles import driver_profiles
from fleetgauge.plans.ordering import with_position
from fleetgauge.plans.shipping import register_pickle_by_value
from fleetgauge.plans.workspace import store
from fleetgauge.schema import BEHAVIOURS

register_pickle_by_value(__name__)

NUM_CURVES = 8
BLOCK_SIZE = 256

_BITS_PER_AXIS = 63 // len(BEHAVIOURS)


def similar_drivers(records: DataFrame, num_peers: int = 5) -> DataFrame:
    """Return each driver's ``num_peers`` approximate nearest peers, ranked by exact distance."""
    return nearest_peers(*driver_profiles(records), num_peers)


def nearest_peers(profiles: DataFrame, num_profiles: int, num_peers: int) -> DataFrame:
    """Compute `similar_drivers` from ``num_profiles`` precomputed profiles."""

    @pandas_udf("array<bigint>")
    def encode_z_order(batch: pd.DataFrame) -> pd.Series:
        codes_by_curve = [
            _z_order(batch.to_numpy(), curve) for curve in range(NUM_CURVES)
        ]
        return pd.Series(list(np.column_stack(codes_by_curve)))

    def find_block_peers(block: pd.DataFrame) -> pd.DataFrame:
        return _nearest_in_block(block, num_peers)

    encoded = profiles.select(
        "driver_id",
        *BEHAVIOURS,
        posexplode(encode_z_order(struct(*BEHAVIOURS))).alias("curve", "code")
    )
    sort_keys = ["curve", "code", "driver_id"]
    numbered = with_position(
        store(encoded, "curves"), sort_keys, NUM_CURVES * num_profiles
    )
    block_size = max(BLOCK_SIZE, num_peers + 1)
    curve_offset = col("position") - 1 - col("curve").cast("bigint") * num_profiles
    # Merge the remainder into the last block so that no block is too small to supply all peers.
    block_id = least(
        floor(curve_offset / block_size), lit(max(num_profiles // block_size - 1, 0))
    )
    rank = dense_rank().over(
        Window.partitionBy("driver_id").orderBy("distance", "peer_id")
    )
    return (
        numbered.withColumn("block", block_id)
        .groupBy("curve", "block")
        .applyInPandas(
            find_block_peers, "driver_id string, peer_id string, distance double"
        )
        .select("driver_id", rank.alias("place"), "peer_id", "distance")
        .where(col("place") <= num_peers)
        .distinct()
    )


def _z_order(profiles: np.ndarray, curve: int) -> np.ndarray:
    """Compute Z-order codes for one curve by interleaving the bits of the rotated coordinates."""
    rng = np.random.default_rng(curve)
    num_axes = profiles.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(num_axes, num_axes)))
    rotated = profiles @ rotation + rng.uniform(-1, 1, num_axes)
    cells = ((1 + rotated / (2 + np.abs(rotated))) * 2 ** (_BITS_PER_AXIS - 1)).astype(
        np.int64
    )
    codes = np.zeros(len(profiles), dtype=np.int64)
    for bit in reversed(range(_BITS_PER_AXIS)):
        for axis in range(num_axes):
            codes = codes << 1 | cells[:, axis] >> bit & 1
    return codes


def _nearest_in_block(block: pd.DataFrame, num_peers: int) -> pd.DataFrame:
    block = block.sort_values("position")
    driver_ids = block["driver_id"].to_numpy()
    features = block[list(BEHAVIOURS)].to_numpy().T
    sq_distances = sum(np.subtract.outer(feature, feature) ** 2 for feature in features)
    np.fill_diagonal(sq_distances, np.inf)
    k = min(num_peers, len(driver_ids) - 1)
    peer_indices = np.argpartition(sq_distances, k, axis=1)[:, :k]
    return pd.DataFrame(
        {
            "driver_id": np.repeat(driver_ids, k),
            "peer_id": driver_ids[peer_indices].ravel(),
            "distance": np.sqrt(
                np.take_along_axis(sq_distances, peer_indices, axis=1)
            ).ravel(),
        }
    )
