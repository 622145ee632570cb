"""Tests for batch jobs: side outputs, idempotency and recovery from interrupted runs."""

from datetime import date

import pytest

from kerbflow import schemas
from kerbflow.jobs import history as upkeep
from kerbflow.jobs import warehouse
from kerbflow.jobs.combined import CombinedHistory
from kerbflow.jobs.csv_import import CsvImport
from kerbflow.jobs.daily import DailyStatistics
from kerbflow.jobs.dashboard import Dashboard, write_zoom_tiles
from kerbflow.jobs.location_list import LocationList
from kerbflow.sinks import versioned
from kerbflow.sinks.lake import write_partitioned
from tests.rows import (
    at,
    body,
    make_df,
    history,
    message,
    points,
    reading,
    response,
    responses,
    collect_sorted_tuples,
    values,
)

MON, TUE = date(2025, 3, 3), date(2025, 3, 4)


def interrupt(*_arguments, **_options):
    raise InterruptedError


def test_csv_import_is_idempotent(spark, tmp_path):
    valid_line = '2025-03-03 08:00:00,Mill Lane,"1, 2",3,4'
    rows = [
        (1, "a", valid_line),
        (2, "a", valid_line + "\r"),
        (3, "b", valid_line),
        (4, "b", "cut"),
        (5, "b", ""),
    ]
    lines_df = make_df(spark, rows, schemas.CSV_LINES)
    job = CsvImport(spark, tmp_path)
    for _ in range(2):
        job.run(lines_df)
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(
            job.outcomes(lines_df), "line_id", "outcome"
        )
    ]
    assert outcomes == ["imported", "repeat", "imported", "bad", "skipped"]
    assert collect_sorted_tuples(job.quarantine.read()) == [(4, "b", "cut")]


def test_revision_can_move_reading_to_another_date(spark, tmp_path):
    job = upkeep.MergedHistory(spark, tmp_path)
    history_df = history(spark, [reading(1, at(8), 50), reading(2, at(day=2), 50)])
    incoming_rows = [
        (1, 1, None, 200, body(0, None), at(day=1)),
        response(2, "{", at(day=3)),
    ]
    for _ in range(2):
        job.initialise(history_df)
        job.merge(responses(spark, incoming_rows))
    assert collect_sorted_tuples(
        job.table.read(), "poll_date", "free_flow_speed", "merge_action"
    ) == [
        (TUE, None, "updated"),
        (date(2025, 3, 5), 60, "kept"),
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "location_id", "reason") == [
        (1, "malformed_json")
    ]


def test_daily_statistics_count_each_load_once(spark, tmp_path, monkeypatch):
    first_week = [
        reading(1, at(8), 10),
        reading(2, at(9), 20),
        reading(3, at(day=1), 90),
    ]
    late_readings = [reading(4, at(10), 60, delay=8 * 86_400)]
    job = DailyStatistics(spark, tmp_path)
    for batch in (first_week[:1], first_week, first_week):
        job.catch_up(history(spark, batch))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("kerbflow.folder.Folder.publish_as", interrupt)
        job.catch_up(history(spark, late_readings))
    DailyStatistics(spark, tmp_path).catch_up(history(spark, late_readings))
    assert collect_sorted_tuples(job.read()) == [
        (1, MON, 3, 30, 10, 60, 2, date(2025, 3, 10)),
        (1, TUE, 1, 90, 90, 90, 1, MON),
    ]


def test_daily_statistics_accept_out_of_order_partial_loads(
    spark, tmp_path, monkeypatch
):
    late_reading = reading(1, at(7), 10, delay=8 * 86_400)
    on_time_reading = reading(2, at(8), 20)
    same_arrival_reading = reading(3, at(8), 60)
    job = DailyStatistics(spark, tmp_path)
    job.catch_up(history(spark, [late_reading]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.table, "merge", interrupt)
        job.catch_up(history(spark, [on_time_reading]))
    job.catch_up(history(spark, [same_arrival_reading, late_reading]))
    assert collect_sorted_tuples(job.read()) == [
        (1, MON, 3, 30, 10, 60, 2, date(2025, 3, 10))
    ]


class TestWarehouse:
    RENAME = (1, 1, at(12, day=1), False, "Weir", 1.0, 2.0)

    @pytest.fixture
    def loaded(self, spark, tmp_path):
        job = warehouse.Warehouse(spark, tmp_path)
        self.load(job, [reading(day, at(8, day=day), 10 * day) for day in range(3)], [])
        return job

    @staticmethod
    def load(job, readings: list[tuple], edits: list[tuple]) -> list[tuple]:
        edits_df = make_df(job.spark, edits, schemas.LOCATION_EDITS)
        job.load(history(job.spark, readings), points(job.spark), edits_df)
        facts_df = job.facts.read().join(job.dimension(), "point_key")
        return collect_sorted_tuples(
            facts_df, "response_id", "version_no", "location_name"
        )

    def test_late_edit_updates_only_subsequent_facts(self, loaded):
        unaffected_files = set(loaded.facts.read([MON, TUE]).inputFiles())
        expected_after_rename = [
            (0, 1, "Mill Lane"),
            (1, 1, "Mill Lane"),
            (2, 2, "Weir"),
        ]
        assert self.load(loaded, [], [self.RENAME]) == expected_after_rename
        assert (
            self.load(loaded, [reading(2, at(8, day=2), 20)], [])
            == expected_after_rename
        )
        revert_edit = (2, 1, at(12, day=1), False, "Mill Lane", -33.5, 20.0)
        assert self.load(loaded, [], [revert_edit]) == [
            (day, 1, "Mill Lane") for day in range(3)
        ]
        assert unaffected_files < set(loaded.facts.read().inputFiles())

    def test_facts_with_stale_dimension_keys_are_not_published(
        self, loaded, monkeypatch
    ):
        summary_before = collect_sorted_tuples(loaded.version_summary())
        original_with_point_keys = warehouse.with_point_keys
        stale_dimension_df = loaded.dimension()
        monkeypatch.setattr(
            warehouse,
            "with_point_keys",
            lambda df, _: original_with_point_keys(df, stale_dimension_df),
        )
        with pytest.raises(warehouse.WarehouseError):
            self.load(loaded, [], [self.RENAME])
        assert collect_sorted_tuples(loaded.version_summary()) == summary_before


def test_combined_history_prefers_sources_with_location_id(spark, tmp_path):
    history_df = history(
        spark, [reading(1, at(8), 10), reading(2, at(8), 11), reading(3, at(9), 12)]
    )
    responses_df = responses(
        spark, [response(3, body(20.5), at(9), delay=6), response(4, "{")] * 2
    )
    messages = [message(hour, at(hour), 30) for hour in (9, 10)] + [
        (0, at(), None, "ping")
    ]
    csv_lines = [
        f'2025-03-03 {hour}:00:00,Mill Lane,"1, 2",40,4' for hour in (10, 11)
    ] + ["cut"]
    lines_df = make_df(
        spark,
        [(n, "a.csv", text) for n, text in enumerate(csv_lines)],
        schemas.CSV_LINES,
    )
    job = CombinedHistory(spark, tmp_path)
    for _ in range(2):
        job.build(
            lines_df,
            history_df,
            responses_df,
            make_df(spark, messages, schemas.MESSAGES),
            points(spark),
        )
    assert collect_sorted_tuples(
        job.read(), "polled_at", "source", "speed", "travel_time", "poll_date"
    ) == [
        (at(8), "history", 11, 90, MON),
        (at(9), "response", 20.5, None, MON),
        (at(10), "message", 30, None, MON),
        (at(11), "csv", 40, None, MON),
    ]
    assert collect_sorted_tuples(job.read("account")) == [
        ("csv", 1, 1),
        ("history", 1, 1),
        ("message", 1, 1),
        ("response", 1, 0),
    ]
    assert collect_sorted_tuples(
        job.read("quarantine"), "source", "source_id", "text"
    ) == [
        ("csv", 2, "cut"),
        ("message", 0, "ping"),
        ("response", 4, "{"),
    ]


class TestCompaction:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = upkeep.dated_history_table(spark, tmp_path)
        rows = [reading(1, at(8), 10)] * 3 + [
            reading(2, at(8), 20),
            reading(3, at(day=1), 30),
        ]
        audit_df = upkeep.compact(history(spark, rows).repartition(5), table)
        assert collect_sorted_tuples(audit_df) == [
            (MON, 4, 2, 1, 1, 20),
            (TUE, 1, 0, 0, 1, 30),
        ]
        return table

    def test_compaction_is_idempotent(self, table):
        assert collect_sorted_tuples(upkeep.compact(table.read([MON]), table)) == [
            (MON, 1, 0, 0, 1, 20)
        ]
        assert values(table.read(), "response_id") == [2, 3]
        assert len(table.read().inputFiles()) == 2

    def test_incomplete_write_does_not_replace_existing_files(self, table, monkeypatch):
        monkeypatch.setattr(
            versioned,
            "write_partitioned",
            lambda df, *args: write_partitioned(df.limit(1), *args),
        )
        with pytest.raises(upkeep.CompactionError):
            upkeep.compact(table.read(), table)
        assert values(table.read(), "response_id") == [2, 3]


def test_downsampling_is_idempotent(spark, tmp_path):
    history_df = history(
        spark, [reading(day, at(8, 7, day=day), 50) for day in (0, 1, 7, 8, 14)]
    )
    for _ in range(2):
        table = upkeep.downsample(history_df, tmp_path)
        assert collect_sorted_tuples(table.read(), "period_start", "grain") == [
            (at(), "day"),
            (at(8, day=1), "hour"),
            (at(8, day=7), "hour"),
            (at(8, 5, day=8), "5min"),
            (at(8, 5, day=14), "5min"),
        ]
    assert "/grain=day/poll_date=2025-03-03/" in table.read(["day"]).inputFiles()[0]


def test_validation_splits_valid_and_quarantined_readings(spark, tmp_path):
    rows = [reading(1, at(8), 50), reading(2, at(8), -1, point=77, delay=-1)]
    valid_df, quarantined_df = upkeep.validate(
        history(spark, rows), points(spark), tmp_path
    )
    assert collect_sorted_tuples(valid_df.drop("poll_date")) == rows[:1]
    assert collect_sorted_tuples(quarantined_df, "response_id", "broken_rules") == [
        (2, ["unlisted_location", "negative_speed", "landed_early"])
    ]


def test_location_list_handles_out_of_order_and_duplicate_edits(spark, tmp_path):
    newer_edits = [
        (5, 1, at(9), True, None, None, None),
        (6, 3, at(9), False, "New Road", 1.0, None),
    ]
    older_edits = [
        (7, 1, at(8), False, "Back Again", 1.0, 2.0),
        (4, 3, at(9), True, None, None, None),
    ]
    job = LocationList(spark, tmp_path)
    for edits in (newer_edits, older_edits, newer_edits):
        job.initialise(points(spark))
        job.apply(make_df(spark, edits, schemas.LOCATION_EDITS))
        assert collect_sorted_tuples(job.read(), "location_id", "edit_id") == [
            (2, None),
            (3, 6),
        ]


def test_interrupted_refresh_preserves_previous_dashboard(spark, tmp_path, monkeypatch):
    # The first reading is exactly a day old: outside the recent window, but the drop's baseline.
    rows = [
        reading(1, at(8), 60),
        reading(2, at(8, 5), 10),
        reading(3, at(8, day=1), 50),
    ]
    next_week_df = history(spark, [*rows, reading(4, at(day=9), 45, point=2)])
    dashboard = Dashboard(spark, tmp_path)
    dashboard.refresh(history(spark, rows), points(spark))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("kerbflow.folder.Folder.publish_as", interrupt)
        dashboard.refresh(next_week_df, points(spark))

    tile_columns = (
        "location_id",
        "lat",
        "last_speed",
        "n_recent",
        "n_congested",
        "n_drops",
    )
    assert collect_sorted_tuples(dashboard.read("tiles"), *tile_columns) == [
        (1, -33.5, 50, 2, 1, 1),
        (2, -33.25, None, 0, 0, 0),
    ]
    assert values(dashboard.read("heatmap"), "avg_speed") == [10, 50]
    assert values(dashboard.read("congestion_alerts"), "window_start") == [at(8, 5)]
    assert values(dashboard.read("incident_alerts"), "response_id") == [2]

    dashboard.refresh(next_week_df, points(spark))
    assert collect_sorted_tuples(dashboard.read("tiles"), "last_speed", "n_recent") == [
        (45, 1),
        (50, 0),
    ]
    assert dashboard.read("incident_alerts").isEmpty()


def test_reading_zoom_level_scans_only_its_partition(spark, tmp_path):
    tiles = write_zoom_tiles(
        history(spark, [reading(1, at(8), 50)]), points(spark), tmp_path
    )
    coarse_df = tiles.read([500_000])
    assert collect_sorted_tuples(coarse_df, "cell_y", "cell_x") == [(-67, 40)]
    assert ["/cell_size=500000/" in path for path in coarse_df.inputFiles()] == [True]
