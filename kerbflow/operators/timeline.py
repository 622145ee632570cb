"""Per-key window operations that handle skew from hot keys and heavily duplicated rows.

``Window.partitionBy(key)`` sends all of a key's rows through one task. A :class:`Timeline` first
picks *boundaries* (cuts), evenly spaced rows of each hot key, and partitions by key and *slice*,
the range of rows that ends at a boundary. Any context a slice needs from other slices is added as
*overlap* rows (flagged by ``_GUEST``), which take part in the window and are dropped afterwards.

Duplicates are adjacent once a slice is sorted, so deduplication needs no extra shuffle. A heavily
duplicated row is bound to be picked as a boundary; the scan skips all rows that equal a boundary
and substitutes the single boundary row.

Boundaries affect only partitioning. Results are exact wherever they fall, even between rows with
the same timestamp. Keys of ordinary size are not split.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    get,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.operators.frames import union_by_name
from kerbflow.schemas import conform_to_schema
from kerbflow.session import cached

# An aggregate that also merges its own partial results: F.sum, F.min or F.max.
Aggregate = Callable[[str], Column]

MIN_SLICE_SETTING = "spark.kerbflow.timeline.minSliceRows"
SLICES_PER_PARTITION_SETTING = "spark.kerbflow.timeline.slicesPerPartition"
DEFAULT_MIN_SLICE_ROWS = 20_000
DEFAULT_SLICES_PER_PARTITION = 4

# Caps the target slice count regardless of input size. This limits the data that is collected and
# broadcast, one row per slice, to a few megabytes.
MAX_SLICES = 100_000

# Boundaries are chosen from a small sample of candidate rows, with this many candidates per slice.
_CANDIDATES_PER_SLICE = 16

_CUTS = "_cuts"
_SLICE = "_slice"
_ON_CUT = "_on_cut"
_GUEST = "_guest"


@dataclass(frozen=True)
class _SliceBoundaries:
    """The slice boundaries of the hot keys.

    ``rows`` holds the boundary rows with their slice numbers. ``positions`` holds a sorted array of
    their order columns for each key, and ``most`` is the maximum array length. ``covers`` is a
    predicate that all rows of those keys satisfy, simple enough to be pushed down to the scan.
    """

    rows: DataFrame
    positions: DataFrame
    most: int
    covers: Column


class Timeline:
    """Rows partitioned by ``key`` and sorted by the ``order`` columns, which must not all be null.

    Rows with equal key and order values must be duplicates, and are counted once. Creating a
    timeline evaluates ``rows`` to find the boundaries. Set ``aggregated`` if the rows come from an
    aggregation by key and order: sampling is then pushed below it and deduplication is skipped.

    Set ``slice_column`` to expose the slice number, so that downstream operations by key and slice
    need no further shuffle. If no key can be hot, set ``uncut`` to skip the boundary search.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        aggregated: bool = False,
        slice_column: str | None = None,
        uncut: bool = False,
    ):
        self.rows = rows
        self.key = list(key)
        self.order = list(order)
        self.aggregated = aggregated
        self.slice_column = slice_column
        self._cuts = None if uncut else self._find_cuts()

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``prev_<column>`` from the previous row; null on a key's first row."""
        return self._own_rows(self._lagged(self._sliced(), columns))

    def with_next(self, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the next row; null on a key's last row."""
        leads = {
            f"next_{column}": lead(column).over(self._window()) for column in columns
        }
        rows = self._overlapping(self._sliced()).withColumns(leads)
        # Only a boundary's overlap copy in the next slice sees its successor, so keep that copy.
        return self._own_rows(rows.withColumn(_GUEST, col(_ON_CUT) & ~col(_GUEST)))

    def with_trail(self, length: int, *columns: str) -> DataFrame:
        """Add ``trail_<column>``, an array of the last ``length`` values ending at the current row.

        Positions before a key's first row are padded with null.
        """
        overlap_rows = None
        if self._cuts and length > 1:
            # A slice may contain only its boundary, so trailing rows can be needed by several
            # subsequent slices.
            next_slices = explode(sequence(col(_SLICE) + 1, col(_SLICE) + (length - 1)))
            overlap_rows = (
                self._sliced(only_busy=True)
                .withColumn(
                    "_from_end", dense_rank().over(self._window(backwards=True))
                )
                .filter(col("_from_end") < length)
                .drop("_from_end")
                .withColumn(_SLICE, next_slices)
            )
        window = self._window()
        lag_arrays = {
            f"trail_{column}": array(
                *[
                    lag(column, offset).over(window)
                    for offset in reversed(range(length))
                ]
            )
            for column in columns
        }
        return self._own_rows(
            self._gathered(self._sliced(), overlap_rows).withColumns(lag_arrays)
        )

    def with_running(
        self,
        earlier: Mapping[str, Aggregate] | None = None,
        later: Mapping[str, Aggregate] | None = None,
    ) -> DataFrame:
        """Add ``earlier_<column>`` and ``later_<column>`` for the columns in the two mappings.

        These are running aggregates over the key's rows strictly before, or after, the current row.
        """
        earlier = dict(earlier or {})
        later = dict(later or {})
        used_columns = [*self.key, *self.order, *earlier, *later]
        if len(set(used_columns)) < len(used_columns):
            raise ValueError(
                "a running column can play no other part; run on a copy of it"
            )
        overlap_rows = self._other_slices(earlier, later) if self._cuts else None
        # An expanding frame is computed in one pass. A shrinking frame that ends at "unbounded
        # following" is recomputed for each row, so "later" sorts in descending order instead.
        descending_window = Window.partitionBy(*self.key, _SLICE).orderBy(
            *map(desc, [_GUEST, *self.order])
        )
        return self._own_rows(
            self._gathered(self._sliced(), overlap_rows)
            .withColumns(_preceding_aggregates(earlier, self._window(), "earlier_"))
            .withColumns(_preceding_aggregates(later, descending_window, "later_"))
        )

    def with_runs(self, label: str, condition: Column, *columns: str) -> DataFrame:
        """Group consecutive rows into runs: ``run_id`` is the ``label`` of the run's first row.

        A row continues the previous row's run if ``condition`` is true. The condition may use
        ``prev_<column>`` for each of ``columns``; those are included in the result.
        """
        run_start = when(~col(_GUEST) & ~coalesce(condition, lit(False)), col(label))
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_id = last(run_start, ignorenulls=True).over(running_window)
        rows = self._lagged(self._sliced(), columns).withColumn("run_id", run_id)
        if not self._cuts:
            return self._own_rows(rows)
        # Rows before a slice's first run start belong to the run open at the previous boundary.
        cross_slice_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        open_runs = (
            self._lagged(self._sliced(only_busy=True), columns)
            .withColumn("run_id", run_id)
            .filter(col(_ON_CUT) & ~col(_GUEST))
            .withColumn(
                "_open_run", last("run_id", ignorenulls=True).over(cross_slice_window)
            )
            .select(*self.key, (col(_SLICE) + 1).alias(_SLICE), "_open_run")
        )
        return self._own_rows(
            rows.join(broadcast(open_runs), [*self.key, _SLICE], "left")
            .withColumn("run_id", coalesce("run_id", "_open_run"))
            .drop("_open_run")
        )

    def _find_cuts(self) -> _SliceBoundaries | None:
        spark = self.rows.sparkSession
        get_conf = spark.conf.get
        min_rows = int(get_conf(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
        n_slices = int(
            get_conf(SLICES_PER_PARTITION_SETTING, str(DEFAULT_SLICES_PER_PARTITION))
        )
        n_slices = min(
            n_slices * int(get_conf("spark.sql.shuffle.partitions")), MAX_SLICES
        )

        with cached(
            self._candidates(min(1.0, _CANDIDATES_PER_SLICE / min_rows))
        ) as candidates:
            n_candidates = candidates.count()
            if n_candidates < 2 * _CANDIDATES_PER_SLICE:
                return None
            fraction = min(1.0, n_slices * _CANDIDATES_PER_SLICE / n_candidates)
            boundaries = self._space_evenly(candidates.sample(fraction, seed=1))
            # Arrow rejects a non-nullable field inside a null struct.
            boundaries = conform_to_schema(
                boundaries, boundaries.schema.toNullable().toDDL()
            )
            arrow_table = boundaries.toArrow()
        if arrow_table.num_rows == 0:
            return None

        boundaries = spark.createDataFrame(arrow_table, boundaries.schema)
        positions = transform(
            _CUTS, lambda row: struct(*[row[c].alias(c) for c in self.order])
        )
        exploded = boundaries.select(*self.key, posexplode(_CUTS).alias(_SLICE, "cut"))
        return _SliceBoundaries(
            rows=exploded.select(*self.key, "cut.*", _SLICE, lit(True).alias(_ON_CUT)),
            positions=boundaries.withColumn(_CUTS, positions),
            most=max(len(key_boundaries) for key_boundaries in arrow_table[_CUTS]),
            covers=col(self.key[0]).isin(arrow_table[self.key[0]].unique().to_pylist()),
        )

    def _candidates(self, fraction: float) -> DataFrame:
        """Sample boundary candidates. Null keys never match in a join, so they cannot be split."""
        rows = self.rows.dropna(subset=self.key)
        if not self.aggregated:
            return rows.sample(fraction, seed=0)
        scaled_hash = shiftrightunsigned(xxhash64(*self.key, *self.order), 11) / float(
            2**53
        )
        return rows.filter(scaled_hash < fraction)

    def _space_evenly(self, candidates: DataFrame) -> DataFrame:
        """Pick evenly spaced boundaries for keys with enough candidates for at least two slices."""
        key_window = Window.partitionBy(*self.key)
        row_number = F.row_number().over(key_window.orderBy(*self.order))
        is_boundary = pmod(row_number, lit(_CANDIDATES_PER_SLICE)) == 0
        is_hot_key = count("*").over(key_window) >= 2 * _CANDIDATES_PER_SLICE
        value_columns = [c for c in self.rows.columns if c not in self.key + self.order]
        boundaries = sort_array(collect_list(struct(*self.order, *value_columns)))
        return (
            candidates.withColumn(_ON_CUT, is_boundary & is_hot_key)
            .filter(_ON_CUT)
            .dropDuplicates(self.key + self.order)
            .groupBy(*self.key)
            .agg(boundaries.alias(_CUTS))
        )

    def _sliced(self, only_busy: bool = False) -> DataFrame:
        """Add each row's slice number: the count of earlier boundaries, found by binary search."""
        rows = self.rows.withColumns({_SLICE: lit(0), _ON_CUT: lit(False)})
        if not self._cuts:
            return rows
        if only_busy:
            rows = rows.filter(self._cuts.covers)
        rows = rows.join(
            broadcast(self._cuts.positions), self.key, "inner" if only_busy else "left"
        )
        position = struct(*self.order)
        slice_index = col(_SLICE)
        for power in reversed(range(self._cuts.most.bit_length())):
            step = 2**power
            is_past_boundary = get(_CUTS, slice_index + (step - 1)) < position
            rows = rows.withColumn(
                _SLICE, slice_index + when(is_past_boundary, step).otherwise(0)
            )
        # Use explode to drop rows that equal a boundary. A filter would be pushed below the binary
        # search and inline it, producing an expression that triples in size with each step.
        slice_or_null = when(
            ~get(_CUTS, slice_index).eqNullSafe(position), array(slice_index)
        )
        interior_rows = rows.withColumn(_SLICE, explode(slice_or_null)).drop(_CUTS)
        return interior_rows.unionByName(self._cuts.rows)

    def _gathered(self, sliced: DataFrame, overlap_rows: DataFrame | None) -> DataFrame:
        """Union each slice with its overlap rows and deduplicate."""
        rows = sliced.withColumn(_GUEST, lit(False))
        if overlap_rows is not None:
            rows = union_by_name(rows, overlap_rows.withColumn(_GUEST, lit(True)))
        if self.aggregated:
            return rows
        position = struct(*self.order)
        is_duplicate = lag(position).over(self._window()).eqNullSafe(position)
        return (
            rows.withColumn("_copy", is_duplicate).filter(~col("_copy")).drop("_copy")
        )

    def _overlapping(self, sliced: DataFrame) -> DataFrame:
        """Add the previous boundary to each slice as an overlap row."""
        overlap_rows = (
            self._cuts.rows.withColumn(_SLICE, col(_SLICE) + 1) if self._cuts else None
        )
        return self._gathered(sliced, overlap_rows)

    def _lagged(self, sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
        lags = {
            f"prev_{column}": lag(column).over(self._window()) for column in columns
        }
        return self._overlapping(sliced).withColumns(lags)

    def _other_slices(self, earlier: dict, later: dict) -> DataFrame:
        """Build one overlap row per slice that aggregates the preceding and following slices."""
        aggregates = earlier | later
        rows = self._sliced(only_busy=True)
        if F.sum in aggregates.values():
            rows = rows.select(*self.key, _SLICE, *self.order, *aggregates).distinct()
        totals = rows.groupBy(*self.key, _SLICE).agg(
            *[agg_fn(column).alias(column) for column, agg_fn in aggregates.items()]
        )
        key_window = Window.partitionBy(*self.key)
        return totals.withColumns(
            _preceding_aggregates(earlier, key_window.orderBy(_SLICE))
            | _preceding_aggregates(later, key_window.orderBy(desc(_SLICE)))
        )

    def _window(self, backwards: bool = False) -> WindowSpec:
        direction = desc if backwards else asc
        return Window.partitionBy(*self.key, _SLICE).orderBy(
            *map(direction, self.order)
        )

    def _own_rows(self, rows: DataFrame) -> DataFrame:
        if self.slice_column:
            rows = rows.withColumn(self.slice_column, col(_SLICE))
        return rows.filter(~col(_GUEST)).drop(_SLICE, _ON_CUT, _GUEST)


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    earlier: Mapping[str, Aggregate] | None = None,
    later: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same key up to, and after, its timestamp.

    Both DataFrames need the ``key`` columns, a timestamp ``at`` and a ``row_id``; rows equal in all
    of these are duplicates. A fact with the same timestamp as the probe counts as earlier. This
    replaces an as-of or range join with a single sort, without materialising probe-fact pairs.
    """
    value_columns = [*(earlier or {}), *(later or {})]
    # As in a join, null keys never match. Those probes bypass the sort, so they cannot skew it.
    has_null_key = reduce(operator.or_, map(isnull, key))
    combined = union_by_name(
        facts.select(*key, "at", "row_id", *value_columns, lit(False).alias("_probe")),
        probes.withColumn("_probe", lit(True)),
    )
    timeline = Timeline(combined.filter(~has_null_key), key, ["at", "_probe", "row_id"])
    enriched = (
        timeline.with_running(earlier, later)
        .filter("_probe")
        .drop("_probe", *value_columns)
    )
    return union_by_name(enriched, probes.filter(has_null_key))


def with_global_row_number(rows: DataFrame, *order: str) -> DataFrame:
    """Add a 1-based global row number as ``place``, avoiding a single-partition window."""
    timeline = Timeline(
        rows.withColumns({"_all": lit(0), "_one": lit(1)}), ["_all"], order
    )
    rank = zeroifnull("earlier__one") + 1
    return timeline.with_running(earlier={"_one": F.sum}).select(
        *rows.columns, rank.alias("place")
    )


def _preceding_aggregates(
    aggregates: Mapping[str, Aggregate], window: WindowSpec, prefix: str = ""
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        prefix + column: agg_fn(column).over(frame)
        for column, agg_fn in aggregates.items()
    }
