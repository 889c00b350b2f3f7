"""Real-time warnings for vehicles approaching a black spot, where hard braking is common."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    session_window,
    struct,
)

from fleetgauge.functions.geo import (
    MAP_CELL,
    parse_coordinates,
    has_valid_position,
    scaled_floor,
)
from fleetgauge.functions.measures import row_count
from fleetgauge.operators.tracks import MAX_GAP_SECONDS
from fleetgauge.plans import proximity
from fleetgauge.plans.workspace import store_and_count
from fleetgauge.session import overridden
from fleetgauge.sources.live_feed import filter_on_time
from fleetgauge.streaming.events import LOCAL_SESSION_MERGE_SETTINGS
from fleetgauge.streaming.running import RunningJob, start_appending, with_pending_rows

CELLS_PER_DEGREE = 500
WARNING_METRES = 300.0

# A lookup table with more rows is not broadcast. A salted join then shards each location's reports.
MAX_BROADCAST_ROWS = 500_000
SHARDS_PER_PLACE = 32

_CUBE_METRES = 2 * WARNING_METRES


class BlackSpots:
    """Grid cells in which at least five ``records``, and at least 20%, show hard braking."""

    def __init__(self, records: DataFrame):
        cell_columns = [
            floor(scaled_floor(coordinate, 3) * CELLS_PER_DEGREE / 1000)
            .cast("int")
            .alias(name)
            for name, coordinate in zip(MAP_CELL, ("latitude", "longitude"))
        ]
        centre = {
            axis: (col(f"cell_{axis}") + 0.5) / CELLS_PER_DEGREE
            for axis in ("lat", "lon")
        }
        spots = (
            records.filter(has_valid_position())
            .groupBy(*cell_columns)
            .agg(row_count(), count("rapid_slowdown").alias("brakings"))
            .filter("brakings >= 5 AND 5 * brakings >= records")
            .withColumns(centre)
            .select(*MAP_CELL, proximity.point().alias("there"))
        )
        spots_by_cube = proximity.explode_nearby_cubes(
            spots, "there", _CUBE_METRES, WARNING_METRES
        )
        self._map, self._map_rows = store_and_count(spots_by_cube, "black-spots")

    def start_warning(
        self, reports: DataFrame, folder: str, every: str | None = None
    ) -> RunningJob:
        """Append a warning for the first report of each approach of a vehicle to a black spot.

        An approach lasts while the vehicle reports from nearby at least every five minutes. Its
        warning is written once no on-time report can change it. The job's result also includes
        pending warnings.
        """
        valid_reports = filter_on_time(
            reports.dropna(subset="plate").filter(has_valid_position())
        )
        approaches = (
            self._near(
                valid_reports.select("plate", "event_time", *parse_coordinates())
            )
            .groupBy(
                "plate",
                *MAP_CELL,
                session_window("event_time", f"{MAX_GAP_SECONDS} seconds"),
            )
            .agg(F.min(struct("event_time", "distance_m")))
        )
        with overridden(reports.sparkSession, LOCAL_SESSION_MERGE_SETTINGS):
            job = start_appending(_finalize_warnings(approaches), folder, every=every)
        return with_pending_rows(
            job, folder, lambda state: _finalize_warnings(state.select("value.*"))
        )

    def _near(self, reports: DataFrame) -> DataFrame:
        points = reports.withColumn("here", proximity.point())
        points = points.withColumn("cube", proximity.cube("here", _CUBE_METRES))
        if self._map_rows <= MAX_BROADCAST_ROWS:
            pairs = points.join(broadcast(self._map), "cube")
        else:
            salt = pmod(F.hash("plate", "event_time"), lit(SHARDS_PER_PLACE))
            all_salts = explode(sequence(lit(0), lit(SHARDS_PER_PLACE - 1)))
            replicated_spots = self._map.withColumn("shard", all_salts).hint("merge")
            pairs = points.withColumn("shard", salt).join(
                replicated_spots, ["cube", "shard"]
            )
        pairs = pairs.withColumn(
            "distance_m", proximity.chord_to_arc(proximity.chord("here", "there"))
        )
        return pairs.filter(col("distance_m") <= WARNING_METRES)


def _finalize_warnings(approaches: DataFrame) -> DataFrame:
    """Build warnings from aggregated or state rows. In both, the last column is the first report."""
    return approaches.toDF(*approaches.columns[:-1], "first").select(
        "plate", *MAP_CELL, "first.*"
    )
