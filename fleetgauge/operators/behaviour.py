"""Behaviour flag analyses: hourly rates, co-occurrence, frequent sequences and durations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    size,
    split,
    try_divide,
    unix_date,
    when,
)

from fleetgauge.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    time_bucket,
    utc_day,
)
from fleetgauge.functions.measures import (
    sum_columns,
    distinct_drivers,
    is_moving,
    is_flag_set,
    row_count,
)
from fleetgauge.operators.tracks import track_blocks
from fleetgauge.operators.trips import TRIP_KEYS, with_trip_start
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.timeline import cumulative_frame
from fleetgauge.plans.workspace import store_and_measure
from fleetgauge.schema import BEHAVIOURS

_HOURS_PER_WEEK = 7 * 24
_MINUTES_PER_DAY = DAY // MINUTE

# The Unix epoch (1970-01-01) is a Thursday, three days after the start of its week.
_FIRST_HOUR_OF_WEEK = 3 * 24


def explode_behaviours(records: DataFrame) -> DataFrame:
    """Explode each record into one row per flagged ``behaviour``."""
    behaviours = array(*(when(is_flag_set(name), name) for name in BEHAVIOURS))
    return records.withColumn("behaviour", explode(behaviours)).filter(
        isnotnull("behaviour")
    )


def hourly_risk_profile(records: DataFrame) -> DataFrame:
    """Return each behaviour's rate, and ratio to its overall rate, for every hour of the week."""
    count_columns = ["records", *BEHAVIOURS]
    week_hour = pmod(time_bucket(HOUR) + _FIRST_HOUR_OF_WEEK, lit(_HOURS_PER_WEEK))
    hourly_counts = (
        records.dropna(subset="event_time")
        .groupBy(week_hour.alias("week_hour"))
        .agg(row_count(), *(count(name).alias(name) for name in BEHAVIOURS))
    )
    zero_counts = records.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).select(
        "id", *(lit(0).alias(name) for name in count_columns)
    )
    window = Window.partitionBy("behaviour")
    rate = try_divide("flagged", "records")
    overall_rate = try_divide(
        F.sum("flagged").over(window), F.sum("records").over(window)
    )
    return (
        hourly_counts.union(zero_counts)
        .groupBy("week_hour")
        .agg(*sum_columns(count_columns))
        .unpivot(["week_hour", "records"], list(BEHAVIOURS), "behaviour", "flagged")
        .select(
            (floor(col("week_hour") / 24) + 1).cast("int").alias("weekday"),
            (col("week_hour") % 24).cast("int").alias("hour"),
            "behaviour",
            "records",
            "flagged",
            rate.alias("rate"),
            try_divide(rate, overall_rate).alias("relative_risk"),
        )
    )


def cooccurrence(records: DataFrame) -> DataFrame:
    """Return the same-record co-occurrence count and lift for each pair of behaviours."""
    # Pre-aggregate by flag combination (at most 128); all other counts derive from these.
    combo_counts = records.groupBy(
        *(is_flag_set(name).alias(name) for name in BEHAVIOURS)
    ).agg(row_count())
    pairs = ", ".join(
        f"struct('{a}' AS behaviour_a, '{b}' AS behaviour_b,"
        f" sum(if({a}, records, 0)) AS count_a, sum(if({b}, records, 0)) AS count_b,"
        f" sum(if({a} AND {b}, records, 0)) AS count_both)"
        for a, b in combinations(sorted(BEHAVIOURS), 2)
    )
    lift = try_divide(
        col("count_both") * col("total"), expr("double(count_a) * count_b")
    )
    return (
        combo_counts.selectExpr(
            "double(sum(records)) AS total", f"array({pairs}) AS pairs"
        )
        .select(inline("pairs"), "total")
        .fillna(0)
        .withColumn("lift", lift)
        .drop("total")
    )


def frequent_sequences(records: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find ordered sequences of two to four behaviours in at least ``min_support`` of all trips.

    A trip contains a>b>c>d if and only if the earliest end of a>b precedes the latest start of
    c>d. These timestamps are simple aggregates, so a trip of any length reduces to about 100
    values and its records are never collected into a list.
    """
    is_trip_start = col("event_time") == col("trip_start")
    events, stats = store_and_measure(
        with_trip_start(track_blocks(records), records)
        .filter(is_trip_start | isnotnull(coalesce(*BEHAVIOURS)))
        .select(*TRIP_KEYS, "event_time", *BEHAVIOURS),
        "flagged",
        trips=count_if(is_trip_start),
    )
    time = col("event_time")
    time_bounds = events.groupBy(*TRIP_KEYS).agg(
        row_count(),
        *(
            F.min(when(is_flag_set(name), time)).alias(f"first_{name}")
            for name in BEHAVIOURS
        ),
        *(
            F.max(when(is_flag_set(name), time)).alias(f"last_{name}")
            for name in BEHAVIOURS
        ),
    )
    subsequences = (
        explode_behaviours(
            join_group_facts(events, time_bounds, TRIP_KEYS, "records", "event_time")
        )
        .groupBy(*TRIP_KEYS, "behaviour")
        .agg(_earliest_finishes().alias("openings"), _latest_starts().alias("endings"))
        .groupBy(*TRIP_KEYS)
        .agg(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("openings", "endings")
            )
        )
    )
    has_no_suffix = isnull("ending")
    return (
        subsequences.withColumn("opening", explode("openings"))
        .withColumn("ending", explode(array_append("endings", None)))
        .filter(has_no_suffix | (col("opening.time") < col("ending.time")))
        .groupBy(concat_ws(">", "opening.pattern", "ending.pattern").alias("pattern"))
        .agg(row_count("trips"))
        .select(
            "pattern",
            size(split("pattern", ">")).alias("pattern_length"),
            "trips",
            try_divide("trips", lit(stats["trips"])).alias("support"),
        )
        .filter(col("support") >= min_support)
    )


def _earliest_finishes() -> Column:
    """Aggregate the earliest end time of each pair that ends with the group's behaviour."""
    return _non_null_events(
        (
            f"concat('{name}>', behaviour)",
            f"min(if(event_time > first_{name}, event_time, NULL))",
        )
        for name in BEHAVIOURS
    )


def _latest_starts() -> Column:
    """Aggregate the latest start time of the group's behaviour and each pair starting with it."""
    pairs = [
        (
            f"concat(behaviour, '>{name}')",
            f"max(if(event_time < last_{name}, event_time, NULL))",
        )
        for name in BEHAVIOURS
    ]
    return _non_null_events([("behaviour", "max(event_time)"), *pairs])


def _non_null_events(entries) -> Column:
    structs = ", ".join(
        f"struct({name} AS pattern, {time} AS time)" for name, time in entries
    )
    return F.filter(expr(f"array({structs})"), lambda event: event["time"].isNotNull())


def oil_leak_streaks(records: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which a vehicle reported an oil leak.

    A streak is ``ongoing`` if the vehicle has no records after its last day.
    """
    dated = records.dropna(subset=["plate", "event_time"]).withColumn("day", utc_day())
    plate_window = Window.partitionBy("plate").orderBy("day")
    leak_days = (
        dated.groupBy("plate", "day")
        .agg(count("oil_leak").alias("leaks"))
        .withColumn("is_last_day", isnull(lead("day").over(plate_window)))
        .filter(col("leaks") > 0)
        .withColumn("streak", unix_date("day") - row_number().over(plate_window))
    )
    leaks = (
        dated.filter(is_flag_set("oil_leak"))
        .groupBy("plate", "day", "driver_id")
        .agg(row_count())
    )
    return (
        join_group_facts(leaks, leak_days, ["plate", "day"], "leaks", "driver_id")
        .groupBy("plate", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (datediff(F.max("day"), F.min("day")) + 1).alias("days"),
            F.sum("records").alias("leak_records"),
            distinct_drivers(),
            bool_or("is_last_day").alias("ongoing"),
        )
        .drop("streak")
    )


def rolling_driving_time(records: DataFrame) -> DataFrame:
    """Return driving minutes, fatigue minutes and the peak rolling 24-hour total per driver-day.

    Each driving minute emits +1 when it enters the 24-hour window and -1 when it expires a day
    later, so one running sum over at most 2,880 deltas gives a day's rolling totals.
    """
    driving_minutes = (
        records.dropna(subset=["driver_id", "event_time"])
        .filter(is_moving())
        .groupBy(time_bucket(MINUTE).alias("minute"), "driver_id")
        .agg(bool_or(is_flag_set("fatigue")).alias("tired"))
    )
    is_entry = col("enters")
    window = Window.partitionBy("day", "driver_id")
    midnight_total = count_if(~is_entry).over(window)
    running_delta = F.sum(when(is_entry, 1).otherwise(-1)).over(
        cumulative_frame(window.orderBy("at", is_entry))
    )
    return (
        driving_minutes.withColumn("enters", explode(lit([True, False])))
        .withColumn("at", col("minute") + when(is_entry, 0).otherwise(_MINUTES_PER_DAY))
        .withColumn("day", utc_day(bucket_start(MINUTE, col("at"))))
        .withColumn("load", midnight_total + running_delta)
        .filter(is_entry)
        .groupBy("driver_id", "day")
        .agg(
            row_count("driving_minutes"),
            count_if("tired").alias("fatigue_minutes"),
            F.max("load").alias("peak_24h_minutes"),
        )
    )
