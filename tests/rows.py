"""Builders for small test inputs. All names, locations and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbflow import schemas

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SAMPLE_LOCATIONS = [
    (1, "Mill Lane", -33.5, 20.0),
    (2, ' Quay, "Old" N\\S ', -33.25, 20.125),
]


def at(hour: float = 0, minute: float = 0, second: float = 0, day: int = 0) -> datetime:
    return MONDAY + timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def points(spark: SparkSession, rows: Iterable[tuple] = SAMPLE_LOCATIONS) -> DataFrame:
    return make_df(spark, rows, schemas.LOCATIONS)


def history(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.READING_HISTORY)


def responses(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.RESPONSES)


def body(speed: object, free_flow: object = 60) -> str:
    return json.dumps(
        {"flowSegmentData": {"currentSpeed": speed, "freeFlowSpeed": free_flow}}
    )


def response(
    number, body_text, polled_at=MONDAY, point=1, status=200, delay=5
) -> tuple:
    return (
        number,
        point,
        polled_at,
        status,
        body_text,
        polled_at + timedelta(seconds=delay),
    )


def reading(number, polled_at, speed, point=1, free_flow=60, delay=5) -> tuple:
    vehicle_count = int((free_flow or 0) / speed * 20) if speed > 0 else 100
    ingested_at = polled_at + timedelta(seconds=delay)
    return (
        number,
        point,
        polled_at,
        speed,
        free_flow,
        vehicle_count,
        90,
        1.0,
        ingested_at,
    )


def message(
    number, polled_at, speed, /, road="Mill Lane", delay=5, **overrides
) -> tuple:
    payload = {
        "timestamp": f"{polled_at:%Y-%m-%d %H:%M:%S.%f}",
        "location_name": road,
        "coordinates": "-33.5, 20.0",
        "speed": speed,
        "vehicle_count": 20,
    }
    return (
        number,
        polled_at + timedelta(seconds=delay),
        road,
        json.dumps(payload | overrides),
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(rows: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(rows, column)]
