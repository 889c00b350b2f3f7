"""Overspeed alerts from the live feed, with a cooldown after each alert.

Whether a report raises an alert depends on earlier reports, which may arrive out of order. Each
track's events are therefore buffered in state until the watermark has passed them.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.functions.clock import MICROS_PER_SECOND, MINUTE
from fleetgauge.plans.shipping import register_pickle_by_value
from fleetgauge.schema import TRACK_KEYS
from fleetgauge.sources.live_feed import filter_on_time, deduplicate_stream
from fleetgauge.streaming.running import RunningJob, start_appending, with_pending_rows

register_pickle_by_value(__name__)

COOLDOWN_SECONDS = 5 * MINUTE

_STATE_SCHEMA = "last_alert bigint, micros array<bigint>, speeds array<int>"
_ALERT_SCHEMA = "driver_id string, plate string, micros bigint, speed int"
_ALERT_COLUMNS = [*TRACK_KEYS, "micros", "speed"]


def start_overspeed_alerts(
    reports: DataFrame,
    folder: str,
    every: str | None = None,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> RunningJob:
    """Append each alert once it is final. The job's result also includes pending alerts."""
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    flagged = filter_on_time(reports.dropna(subset=[*TRACK_KEYS, "overspeed"]))
    # After deduplication, elapsed time bounds how many rows one track can send to Python.
    alerts = (
        deduplicate_stream(flagged.select(*TRACK_KEYS, "event_time", "speed"))
        .withColumn("micros", unix_micros("event_time"))
        .groupBy(*TRACK_KEYS)
        .applyInPandasWithState(
            partial(_update_alert_state, cooldown_micros),
            _ALERT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    job = start_appending(_with_alert_time(alerts), folder, every=every)

    def extract_pending_alerts(state: DataFrame) -> DataFrame:
        tracks = state.select("key.*", "value.groupState.*")
        return _with_alert_time(
            tracks.mapInPandas(
                partial(_get_pending_alerts, cooldown_micros), _ALERT_SCHEMA
            )
        )

    return with_pending_rows(job, folder, extract_pending_alerts)


def _with_alert_time(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        *TRACK_KEYS, timestamp_micros("micros").alias("alert_time"), "speed"
    )


def _apply_cooldown(
    events: list[tuple], last_alert: int | None, cooldown_micros: int
) -> Iterator[tuple]:
    """Yield the (micros, speed) events outside any cooldown. ``events`` must be in time order."""
    for micros, speed in events:
        if pd.isna(last_alert) or micros - last_alert >= cooldown_micros:
            last_alert = micros
            yield micros, speed


def _update_alert_state(
    cooldown_micros: int,
    track_key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge a track's new reports into its state and emit the alerts up to the watermark."""
    last_alert, micros, speeds = state.get if state.exists else (None, [], [])
    max_speeds = dict(zip(micros, speeds))
    for batch in batches:
        for timestamp, speed in zip(batch["micros"].tolist(), batch["speed"].tolist()):
            non_null_speeds = (
                int(value)
                for value in (max_speeds.get(timestamp), speed)
                if pd.notna(value)
            )
            max_speeds[timestamp] = max(non_null_speeds, default=None)

    watermark = state.getCurrentWatermarkMs() * 1000
    events = sorted(max_speeds.items())
    finalized = [event for event in events if event[0] <= watermark]
    pending = dict(events[len(finalized) :])
    alerts = list(_apply_cooldown(finalized, last_alert, cooldown_micros))
    if alerts:
        last_alert = alerts[-1][0]

    timeout_micros = min(pending) if pending else last_alert + cooldown_micros
    if timeout_micros > watermark:
        state.update((last_alert, list(pending), list(pending.values())))
        state.setTimeoutTimestamp(timeout_micros // 1000)
    else:
        state.remove()
    if alerts:
        yield pd.DataFrame(
            [(*track_key, *alert) for alert in alerts], columns=_ALERT_COLUMNS
        )


def _get_pending_alerts(
    cooldown_micros: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the alerts that buffered events will raise unless an earlier report still arrives."""
    for states in batches:
        alerts = [
            (state.driver_id, state.plate, *alert)
            for state in states.itertuples()
            for alert in _apply_cooldown(
                list(zip(state.micros, state.speeds)), state.last_alert, cooldown_micros
            )
        ]
        yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS)
