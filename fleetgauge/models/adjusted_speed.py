"""Driver speeds adjusted for location effects.

Each speed is modeled as the fleet mean plus a driver effect plus a map-cell effect, with a ridge
penalty on all effects. The cell effects are eliminated, and the driver effects are solved with the
conjugate gradient method. Driver, cell and visit data all stay in DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, zeroifnull

from fleetgauge.functions.geo import MAP_CELL
from fleetgauge.functions.measures import is_moving, row_count
from fleetgauge.operators.map_cells import with_map_cell
from fleetgauge.plans.skew import make_salted_joiner
from fleetgauge.plans.workspace import store, store_and_measure

MAX_ITERATIONS = 500


def location_adjusted_speed(
    records: DataFrame, penalty: float = 25, tolerance: float = 0.005
) -> DataFrame:
    """Compute each driver's ``readings``, ``raw_speed`` and ``adjusted_speed`` while moving.

    ``adjusted_speed`` is guaranteed to be within the relative ``tolerance`` of the exact solution.
    """
    visit_totals, fleet_stats = store_and_measure(
        with_map_cell(records.dropna(subset="driver_id").filter(is_moving()))
        .groupBy(*MAP_CELL, "driver_id")
        .agg(row_count("readings"), F.sum("speed").alias("speed_sum")),
        "visits",
        mean=zeroifnull(try_divide(F.sum("speed_sum"), F.sum("readings"))),
    )
    visits = _Visits(visit_totals)
    preconditioner = col("readings") + penalty
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    adjusted_speed = (fleet_stats["mean"] + col("effect")).alias("adjusted_speed")
    # The system is an M-matrix, so max(|residual| / row sum) bounds the error of every effect.
    convergence_aggs = [
        F.max(F.abs(residual) / col("row_sum")),
        F.min(F.abs(adjusted_speed)),
    ]

    drivers = store(
        _initial_solver_state(visits, fleet_stats["mean"], penalty), "drivers"
    )
    residual_norm_sq = None
    for _ in range(MAX_ITERATIONS):
        error_bound, min_speed, new_norm_sq = drivers.agg(
            *convergence_aggs, F.sum(residual**2 / preconditioner)
        ).first()
        if error_bound is None or error_bound <= tolerance * (min_speed - error_bound):
            return drivers.select("driver_id", "readings", "raw_speed", adjusted_speed)
        beta = new_norm_sq / residual_norm_sq if residual_norm_sq else 0.0
        residual_norm_sq = new_norm_sq
        drivers = drivers.withColumn(
            "direction", residual / preconditioner + beta * direction
        )
        drivers, metrics = store_and_measure(
            _with_matvec_product(drivers, visits, penalty),
            "drivers",
            curvature=F.sum(direction * matvec),
        )
        alpha = residual_norm_sq / metrics["curvature"]
        drivers = drivers.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
    raise RuntimeError(
        f"The driver effects did not converge in {MAX_ITERATIONS} steps."
    )


class _Visits:
    """One row per driver and cell, with salted joins for skew from shared logins or busy cells."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self.join_drivers = make_salted_joiner(
            df.withColumn("cell", struct(*MAP_CELL)), ["driver_id"], spread_by="cell"
        )
        self.join_cells = make_salted_joiner(df, MAP_CELL, spread_by="driver_id")


def _initial_solver_state(
    visits: _Visits, fleet_mean: float, penalty: float
) -> DataFrame:
    """Initialize each driver with a zero ``effect``, its ``residual`` and matrix ``row_sum``."""
    readings = col("readings")
    centered_sum = col("speed_sum") - fleet_mean * readings
    weight = F.sum(readings) + penalty
    cells = visits.rows.groupBy(*MAP_CELL).agg(
        (F.sum(centered_sum) / weight).alias("cell_effect"),
        (penalty / weight).alias("shrinkage"),
    )
    return (
        visits.join_cells(cells)
        .groupBy("driver_id")
        .agg(
            F.sum(readings).alias("readings"),
            (F.sum("speed_sum") / F.sum(readings)).alias("raw_speed"),
            F.sum(centered_sum - readings * col("cell_effect")).alias("residual"),
            (penalty + F.sum(readings * col("shrinkage"))).alias("row_sum"),
            lit(0.0).alias("effect"),
            lit(0.0).alias("direction"),
        )
    )


def _with_matvec_product(
    drivers: DataFrame, visits: _Visits, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search ``direction``."""
    readings = col("readings")
    cells = (
        visits.join_drivers(drivers.select("driver_id", "direction"))
        .groupBy(*MAP_CELL)
        .agg(
            (F.sum(readings * col("direction")) / (F.sum(readings) + penalty)).alias(
                "shift"
            )
        )
    )
    corrections = (
        visits.join_cells(cells)
        .groupBy("driver_id")
        .agg(F.sum(readings * col("shift")).alias("absorbed"))
    )
    matvec = (readings + penalty) * col("direction") - col("absorbed")
    return (
        drivers.join(corrections, "driver_id")
        .withColumn("image", matvec)
        .drop("absorbed")
    )
