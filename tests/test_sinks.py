"""Tests for sinks: round trips, empty batches, idempotent writes and partial failures."""

import csv
from datetime import date

import pytest

from kerbflow import schemas
from kerbflow.sinks.batch_log import BatchLog
from kerbflow.sinks.csv_history import append_csv, read_csv_history
from kerbflow.sinks.lake import Lake
from kerbflow.sinks.versioned import VersionedTable
from tests.rows import at, make_df, points, responses, collect_sorted_tuples, values

EDGE_CASE_NAMES = [
    "",
    " ",
    ' a, "b" \\',
    '\\"',
    "#1",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "null",
    "ط\U0001f6a6",
]


def files(directory) -> set:
    return {path for path in directory.rglob("part-*") if "_staging" not in str(path)}


def test_csv_layout(spark, tmp_path):
    rows = [
        (at(8, 0, 0.123456), "Mill Lane", "-33.5, 20.0", speed, 30)
        for speed in (40, 40.25)
    ]
    append_csv(make_df(spark, rows, schemas.READING).coalesce(1), str(tmp_path))
    (part_file,) = files(tmp_path)
    assert part_file.read_text().splitlines() == [
        "timestamp,location_name,coordinates,speed,vehicle_count",
        '2025-03-03 08:00:00.123456,Mill Lane,"-33.5, 20.0",40,30',
        '2025-03-03 08:00:00.123456,Mill Lane,"-33.5, 20.0",40.25,30',
    ]


def test_csv_append_preserves_edge_case_names_and_existing_rows(spark, tmp_path):
    rows = [
        (at(8), name, "1.0, 2.0", 1e-9, 30)
        for name in [*EDGE_CASE_NAMES, "x" * 100_000]
    ]
    for _ in range(2):
        append_csv(make_df(spark, rows, schemas.READING), str(tmp_path))
    assert collect_sorted_tuples(read_csv_history(spark, str(tmp_path))) == sorted(
        rows * 2
    )
    names = set()
    for path in files(tmp_path):
        with path.open(newline="", encoding="utf-8") as csv_file:
            names |= {record["location_name"] for record in csv.DictReader(csv_file)}
    assert names == {row[1] for row in rows}


def test_reads_csv_from_external_writers(spark, tmp_path):
    lines = [
        ",".join(schemas.READING_COLUMNS),
        '2025-03-03 08:00:00,Mill Lane,"1.0, 2.0",41.0,29',
    ]
    (tmp_path / "old.csv").write_text("\r\n".join(lines) + "\r\n", newline="")
    actual = collect_sorted_tuples(read_csv_history(spark, str(tmp_path)))
    assert actual == [(at(8), "Mill Lane", "1.0, 2.0", 41, 29)]


def test_empty_batch_writes_no_files(spark, tmp_path):
    empty_df = make_df(spark, [], schemas.READING)
    append_csv(empty_df, str(tmp_path / "csv"))
    BatchLog(spark, tmp_path / "log", schemas.READING).append(empty_df, 0)
    lake_schema = f"{schemas.READING}, poll_date date"
    lake = Lake(spark, tmp_path / "lake", lake_schema, "speed", "timestamp")
    lake.append(empty_df)
    assert list(tmp_path.iterdir()) == []
    assert lake.read().isEmpty()
    assert read_csv_history(spark, str(tmp_path / "csv")).isEmpty()


def test_batch_log_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, tmp_path, "id bigint")

    def fail_after_writing(staging_dir):
        spark.range(100).write.parquet(staging_dir.path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        log.publish(0, fail_after_writing)
    assert log.read().isEmpty()
    for batch_id in (0, 0, 11):
        log.append(spark.range(2), batch_id)
    assert values(log.read(), "id") == [0, 0, 1, 1]
    assert (log.numbers(), log.next_number()) == ([0, 11], 12)


def test_lake_append_completes_partial_batch_and_preserves_existing_rows(
    spark, tmp_path
):
    schema = "id bigint, time timestamp, landed timestamp"
    lake = Lake(spark, tmp_path, f"{schema}, poll_date date", "id", "time", "landed")
    first_batch = [(1, at(8), at(8)), (2, at(23, 59, 59.999999), at(day=1))]
    second_batch = [(3, at(day=1), at(day=1)), (4, at(9), at(day=2))]
    for batch in (
        first_batch,
        second_batch[:1],
        second_batch,
        first_batch + second_batch,
    ):
        lake.append(make_df(spark, batch, schema))
    assert (
        collect_sorted_tuples(lake.read(), "id", "time", "landed")
        == first_batch + second_batch
    )
    assert {path.parent.name for path in files(tmp_path)} == {
        "poll_date=2025-03-03",
        "poll_date=2025-03-04",
    }


class TestVersionedTable:
    SCHEMA = "id bigint, day date, text string"
    MON, TUE = date(2025, 3, 3), date(2025, 3, 4)
    ROWS = ((1, MON, "a"), (2, TUE, "b"), (3, TUE, "c"))

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, tmp_path, self.SCHEMA, ["day"])
        assert not table.exists()
        table.replace(make_df(spark, self.ROWS, self.SCHEMA), progress={"load": 1})
        return table

    def test_upsert_rewrites_only_affected_partitions(self, spark, tmp_path, table):
        files_before = files(tmp_path)
        snapshot_df = table.read()
        table.upsert(
            make_df(spark, [(3, self.TUE, None), (4, self.TUE, "d")], self.SCHEMA),
            ["id"],
        )
        assert collect_sorted_tuples(table.read(), "id", "text") == [
            (1, "a"),
            (2, "b"),
            (3, None),
            (4, "d"),
        ]
        assert {path.parent.name for path in files(tmp_path) - files_before} == {
            "day=2025-03-04"
        }
        assert collect_sorted_tuples(snapshot_df) == list(self.ROWS)
        assert table.progress() == {"load": 1}

    def test_failed_validation_leaves_table_unchanged(self, spark, table):
        def fail_validation(staged_df):
            assert values(staged_df, "id") == [9]
            raise InterruptedError

        with pytest.raises(InterruptedError):
            df = make_df(spark, [(9, self.MON, "z")], self.SCHEMA)
            table.replace(df, progress={"load": 2}, check=fail_validation)
        assert (collect_sorted_tuples(table.read()), table.progress()) == (
            list(self.ROWS),
            {"load": 1},
        )
        assert len(table.unused_folders()) == 1

    def test_writer_cleans_up_only_its_own_files(
        self, spark, tmp_path, table, monkeypatch
    ):
        monkeypatch.setattr("kerbflow.sinks.versioned.KEPT_VERSIONS", 1)
        previous_run_files = files(tmp_path)
        writer = VersionedTable(spark, tmp_path, self.SCHEMA, ["day"])
        for row_id, day in enumerate(
            [self.MON, self.TUE, self.TUE, self.TUE, self.TUE]
        ):
            writer.replace(make_df(spark, [(row_id, day, "")], self.SCHEMA), [day])
        assert values(table.read(), "id") == [0, 4]
        assert previous_run_files < files(tmp_path)
        assert len(files(tmp_path) - previous_run_files) == 3

    def test_replace_with_empty_df_clears_partition(self, spark, table):
        table.replace(make_df(spark, [], self.SCHEMA), [self.TUE])
        assert values(table.read(), "id") == [1]

    def test_replace_rejects_rows_outside_target_partitions(self, spark, table):
        with pytest.raises(ValueError, match="2025-03-03"):
            table.replace(make_df(spark, self.ROWS, self.SCHEMA), [self.TUE])
