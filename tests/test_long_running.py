"""Tests for long-running jobs: crashes, backlogs, truncated files, edits and growing directories."""

import json

import pytest
from kerbflow.jobs.csv_import import CsvFolderImport
from kerbflow.sinks import lake
from kerbflow.streaming import loads
from kerbflow.streaming.replay import land
from tests.rows import at, points, responses, collect_sorted_tuples


class TestCsvFolder:
    HEADER = "timestamp,location_name,coordinates,speed,vehicle_count"

    @staticmethod
    def line(number: int) -> str:
        return f'2025-03-03 08:00:00.{number:06d},Écluse,"1, 2",{number},4'

    def test_line_numbers_are_preserved_across_input_splits(
        self, spark, tmp_path, settings
    ):
        settings("spark.sql.files.maxPartitionBytes", 3000)
        (tmp_path / "in").mkdir()
        (tmp_path / "in/a.csv").write_text(
            "".join(f"{self.line(n)}\n" for n in range(1, 501))
        )
        job = CsvFolderImport(spark, tmp_path / "out")
        job.run(tmp_path / "in")
        assert collect_sorted_tuples(job.lake.read(), "line_number", "speed") == [
            (n, n) for n in range(1, 501)
        ]

    def test_incremental_import_adds_only_complete_new_lines(
        self, spark, tmp_path, monkeypatch
    ):
        path = tmp_path / "old files/north+south/50% é.csv"
        path.parent.mkdir(parents=True)
        # Deliberately malformed: an unclosed quote and a carriage return within a line.
        lines = [
            self.line(1),
            'cut,"off',
            self.HEADER + "\r",
            self.line(4),
            self.line(1),
            "a\rb",
        ]
        text = "\n".join(lines) + "\n\n"
        job = CsvFolderImport(spark, tmp_path / "out")

        path.write_text(text[: text.index(self.line(4)) + 30], newline="")
        job.run(tmp_path / "old files")
        assert collect_sorted_tuples(
            job.account(), "n_lines", "n_bad", "n_imported"
        ) == [(3, 1, 1)]

        path.write_text(text, newline="")
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(job.ledger, "upsert", None)
            job.run(tmp_path / "old files")
        job.run(tmp_path / "old files")
        monkeypatch.setattr("kerbflow.sources.text_files.TextFolder.lines", None)
        job.run(tmp_path / "old files")

        expected_stats = at(8, 0, 1e-6), at(8, 0, 4e-6), 2.5
        assert collect_sorted_tuples(job.account()) == [
            ("north+south/50% é.csv", 7, 2, 2, 1, 2, 2, *expected_stats)
        ]
        assert collect_sorted_tuples(job.quarantine.read().drop("file_name")) == [
            (2, 'cut,"off'),
            (6, "a\rb"),
        ]
