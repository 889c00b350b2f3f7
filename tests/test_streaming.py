"""Streaming jobs across restarts: what they write, when, and what they keep in their state."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.cli import STREAMING_JOBS
from fleetgauge.queries import streams
from fleetgauge.sources import keyed_table
from fleetgauge.sources.daily_files import stream_records
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.live_feed import stream_reports
from fleetgauge.sources.tables import live_reports
from fleetgauge.streaming import alerts, daily, events, monitors
from fleetgauge.streaming.running import read_state_store
from tests.building import arrow_table, time_at, report, rows, sorted_rows, values
from tests.comparing import assert_same_table, run_sql


class StreamingJobRunner:
    """A job that is started anew for each delivery of reports."""

    def __init__(self, spark, root: Path, start):
        self.spark, self.start = spark, start
        self.inbox = root / "inbox"
        self.folder = str(root / "job")
        self.inbox.mkdir(parents=True)

    def deliver(self, *reports: dict):
        received = [{"received_at": row["event_time"], **row} for row in reports]
        name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(arrow_table("live_reports", received), self.inbox / name)
        self.job = self.start(stream_reports(self.spark, str(self.inbox)), self.folder)
        return self.job.finish()

    def appended(self):
        return self.spark.read.parquet(f"{self.folder}/table")

    def state_rows(self) -> int:
        return sum(
            step.numRowsTotal for step in self.job.query.lastProgress.stateOperators
        )


def other_vehicle_report(seconds: float, **fields) -> dict:
    return report(seconds, driver_id="bob", plate="CD-2", **fields)


def test_the_speed_monitor_allows_a_day_of_lateness_and_keeps_no_state(spark, tmp_path):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    inbox.mkdir()

    def run():
        return daily.start_speed_monitor(
            stream_records(spark, str(inbox)), folder
        ).finish()

    def deliver(name: str, *readings: tuple[str, int]):
        (inbox / name).write_text(
            "".join(f"ann,,,,{v},,,2024-03-{time}\n" for time, v in readings)
        )
        return sorted_rows(run(), "day", "records", "avg_speed")

    first, second = date(2024, 3, 1), date(2024, 3, 2)
    assert run().count() == 0
    assert deliver("2024-03-01", ("01 10:00:00", 10), ("30 00:00:00", 99)) == [
        (first, 1, 10.0)
    ]
    deliver("2024-03-02.a", ("02 23:59:59", 30))
    settled = [(first, 2, 15.0), (second, 1, 30.0)]
    assert deliver("2024-03-02.b", ("01 00:00:00", 20)) == settled
    assert deliver("2024-03-04", ("02 12:00:00", 99), ("04 08:00:00", 5))[:2] == settled
    assert not Path(folder, "checkpoint", "state").exists()


@pytest.mark.parametrize("max_batch_bytes", [None, 1])
def test_the_speed_monitor_takes_a_backlog_in_any_order(
    spark, tmp_path, max_batch_bytes
):
    (tmp_path / "inbox").mkdir()
    for day in range(1, 7):
        file = tmp_path / "inbox" / f"2024-03-0{day}"
        file.write_text(f"ann,,,,{day},,,2024-03-0{day} 12:00:00\n")
        os.utime(file, (file.stat().st_mtime - 60 * day,) * 2)
    records = stream_records(spark, str(tmp_path / "inbox"), max_batch_bytes)
    days = daily.start_speed_monitor(records, str(tmp_path / "job")).finish()
    assert sorted_rows(days) == [
        ("ann", date(2024, 3, day), 1, day) for day in range(1, 7)
    ]


def test_the_speed_monitor_does_not_silently_skip_an_undated_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "latest").write_text("ann,,,,1,,,2024-03-01 00:00:00\n")
    records = stream_records(spark, str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException, match="needs its date"):
        daily.start_speed_monitor(records, str(tmp_path / "job")).finish()


def test_ingest_adds_late_records_to_their_day_and_nothing_without_files(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    folder = tmp_path / "job"
    inbox.mkdir()

    def run():
        stored = daily.start_ingest(
            stream_records(spark, str(inbox), 1), str(folder)
        ).finish()
        return sorted_rows(stored, "day", "speed")

    (inbox / "a").write_text("ann,,,,1,,,2024-03-01 00:00:00\n" * 2)
    run()
    (inbox / "b").write_text("ann,,,,2,,,2024-03-01 23:59:59\n")
    (inbox / "c").write_text("ann,,,,3\n")
    day = date(2024, 3, 1)
    assert run() == run() == [(None, 3), (day, 1), (day, 1), (day, 2)]
    assert (folder / "table" / "day=2024-03-01").is_dir()


@pytest.mark.parametrize("after_commit", [False, True])
def test_a_crash_around_an_upsert_loses_and_repeats_nothing(
    spark, tmp_path, monkeypatch, after_commit
):
    feed = StreamingJobRunner(spark, tmp_path, monitors.start_driver_summary)
    feed.deliver(report(0, speed=10))
    upsert = KeyedTable.upsert

    def crash(*arguments):
        if after_commit:
            upsert(*arguments)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash)
        feed.deliver(report(1, speed=20))
    assert rows(feed.deliver(report(2, speed=60)), "reports", "avg_speed") == [
        (3, 30.0)
    ]


def test_a_job_can_keep_running(spark, tmp_path):
    feed = StreamingJobRunner(spark, tmp_path, monitors.start_status_board)
    job = feed.start(
        stream_reports(spark, str(feed.inbox)), feed.folder, every="100 milliseconds"
    )
    try:
        for arrival, (seconds, speed) in enumerate([(50, 1), (40, 2)]):
            sent = arrow_table(
                "live_reports", [report(seconds, speed=speed, received_at=time_at(60))]
            )
            pq.write_table(sent, feed.inbox / "_arriving")
            (feed.inbox / "_arriving").rename(feed.inbox / f"{arrival}.parquet")
            job.query.processAllAvailable()
            assert rows(job.result(), "event_time", "speed") == [(time_at(50), 1)]
    finally:
        job.query.stop()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_a_job_has_an_empty_result_until_something_arrives(spark, tmp_path, name):
    watch, start = STREAMING_JOBS[name]
    (tmp_path / "inbox").mkdir()
    assert (
        start(watch(spark, str(tmp_path / "inbox")), str(tmp_path / "job"))
        .finish()
        .isEmpty()
    )


def test_closed_windows_leave_the_state(spark, tmp_path):
    feed = StreamingJobRunner(spark, tmp_path, monitors.start_sliding_speed)
    feed.deliver(report(0, speed=10))
    assert feed.deliver(report(3600, speed=20)).count() == 10
    assert feed.state_rows() == 5


def test_copies_are_recognised_after_a_restart_and_then_forgotten(spark, tmp_path):
    feed = StreamingJobRunner(spark, tmp_path, events.start_deduplicating)
    feed.deliver(report(0, speed=1), report(86_399, speed=2))
    feed.deliver(report(0, speed=1, received_at=time_at(86_399.999)))
    assert sorted(values(feed.deliver(report(200_000, speed=3)), "speed")) == [1, 2, 3]
    # Only the newest report is left, once in each of the two passes against copies.
    assert feed.state_rows() == 2


def test_a_late_report_joins_two_sessions_and_silence_closes_them(spark, tmp_path):
    feed = StreamingJobRunner(spark, tmp_path, events.start_sessions)
    assert feed.deliver(report(0, speed=80), report(600, speed=30)).count() == 2
    session = ("ann", "AB-1", time_at(0), time_at(600), 3, 80, True)
    assert rows(feed.deliver(report(300, received_at=time_at(899)))) == [session]
    assert feed.appended().count() == 0
    feed.deliver(other_vehicle_report(1501))
    assert rows(feed.appended()) == [session]
    assert feed.state_rows() == 1


def test_an_alert_is_written_only_once_no_earlier_report_can_arrive(spark, tmp_path):
    feed = StreamingJobRunner(spark, tmp_path, alerts.start_overspeed_alerts)
    pending = feed.deliver(
        *(report(t, overspeed="1", speed=90) for t in (100, 300, 400))
    )
    assert sorted(values(pending, "alert_time")) == [time_at(100), time_at(400)]
    assert feed.appended().count() == 0

    feed.deliver(
        report(0, overspeed="0", received_at=time_at(599)),
        other_vehicle_report(700, overspeed="1"),
    )
    assert rows(feed.appended(), "alert_time", "speed") == [(time_at(0), None)]
    feed.deliver(
        report(300, overspeed="1", speed=95, received_at=time_at(800)),
        other_vehicle_report(5000, overspeed="1"),
    )
    assert sorted_rows(feed.appended(), "driver_id", "alert_time", "speed") == [
        ("ann", time_at(0), None),
        ("ann", time_at(300), 95),
        ("bob", time_at(700), None),
    ]
    assert values(read_state_store(spark, feed.folder), "key.driver_id") == ["bob"]


def test_a_pair_is_found_across_restarts_whichever_report_comes_first(spark, tmp_path):
    feed = StreamingJobRunner(spark, tmp_path, events.start_overspeed_then_brake)
    feed.deliver(report(70, rapid_slowdown="1"))
    feed.deliver(
        *(
            report(t, overspeed="1", received_at=time_at(500))
            for t in (9, 10, 10, 69, 70)
        )
    )
    pairs = feed.deliver(
        other_vehicle_report(9000, overspeed="1"),
        other_vehicle_report(9100, rapid_slowdown="1"),
    )
    assert sorted(values(pairs, "gap_secs")) == [1.0, 60.0]
    # The two newest reports are each held twice against copies, and in three slots of the join.
    assert feed.state_rows() == 7


def test_results_do_not_depend_on_the_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 1)
    statements = {
        monitors.start_driver_summary: streams.STREAM_DRIVER_SUMMARY_SQL,
        monitors.start_status_board: streams.STREAM_LATEST_STATUS_SQL,
        monitors.start_sliding_speed: streams.STREAM_SLIDING_SPEED_SQL,
        monitors.start_feed_health: streams.STREAM_FEED_HEALTH_SQL,
        events.start_deduplicating: streams.STREAM_DEDUPLICATE_SQL,
        events.start_sessions: streams.STREAM_DRIVING_SESSIONS_SQL,
        events.start_overspeed_then_brake: streams.STREAM_OVERSPEED_THEN_BRAKE_SQL,
        alerts.start_overspeed_alerts: streams.STREAM_OVERSPEED_ALERTS_SQL,
    }
    recorded = (
        live_reports(spark, awkward_dir).orderBy("received_at").toArrow().to_pylist()
    )

    def in_five_deliveries(start):
        feed = StreamingJobRunner(spark.newSession(), tmp_path / start.__name__, start)
        size = len(recorded) // 5
        for first in range(0, len(recorded), size + 1):
            result = feed.deliver(*recorded[first : first + size + 1])
        return result.toArrow()

    with ThreadPoolExecutor(len(statements)) as pool:
        for result, statement in zip(
            pool.map(in_five_deliveries, statements), statements.values()
        ):
            assert_same_table(result, run_sql(statement, awkward_dir))
