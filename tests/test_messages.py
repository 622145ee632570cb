"""Tests for encoding and decoding messages and CSV lines. Malformed inputs are synthetic."""

from kerbflow import schemas
from kerbflow.operators.csv_lines import parse_csv_lines
from tests.rows import at, make_df, collect_sorted_tuples

TIMESTAMPS = {
    "2025-03-03 08:00:00": at(8),
    "2025-03-03 08:00:00.5": at(8, 0, 0.5),
    "2025-03-03 08:00:00.000001": at(8, 0, 1e-6),
    "2025-03-03 08:00:00.": None,
    "2025-03-03 08:00:00.1234567": None,
    "2025-03-03T08:00:00": None,
    "2025-03-03 08:00:00Z": None,
    "2025-03-03 08:00:00\n": None,
    " 2025-03-03 08:00:00": None,
    "2025-3-3 8:00:00": None,
    "2025-03-03 24:00:00": None,
    "2025-03-03 23:59:60": None,
    "2025-02-29 08:00:00": None,
    "0000-01-01 08:00:00": None,
}


def test_long_csv_location_name_is_not_truncated(spark):
    name = '$1 \\ "quoted", ' * 20_000
    line = '2025-03-03 08:00:00,"{}","1.5, -2",41.0,29\r'.format(
        name.replace('"', '""')
    )
    parsed_df = parse_csv_lines(make_df(spark, [(1, "a.csv", line)], schemas.CSV_LINES))
    assert collect_sorted_tuples(
        parsed_df, "kind", "location_name", "lon", "speed"
    ) == [("reading", name, -2, 41)]
