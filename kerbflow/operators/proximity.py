"""Exact geospatial distance searches, implemented as equi-joins on a 3D grid.

Locations cluster in city centres, so grid cells can be heavily skewed. When the result is smaller
than the set of nearby pairs, dense cells are never compared point by point: they are pruned by
bounding box, and subdivided only while they could still affect the result.

Inputs have ``lat`` and ``lon`` columns. ``spot`` holds the Cartesian position ``x``, ``y``, ``z``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kerbflow.functions import geo
from kerbflow.operators.components import assign_node_ids, with_components
from kerbflow.operators.frames import union_by_name
from kerbflow.session import checkpoint

AXES = ("x", "y", "z")

# Maximum number of positions in a cell for brute-force comparison.
DENSE_THRESHOLD = 64

# Subdivisions per axis for dense cells in the nearest-neighbour search.
_SUBDIVISIONS = 4

# Added to search radii, in metres, so that rounding errors cannot exclude a candidate.
_TOLERANCE_M = 1e-3


def proximity_join(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Join rows within ``radius_m`` of each other, as structs ``a`` and ``b`` with ``distance_m``.

    Use when one side is known to be sparse. Otherwise see :func:`find_nearby_pairs`.
    """
    cell_size = 2 * (radius_m + _TOLERANCE_M)
    probes = left.select(struct("*").alias("a"), geo.to_cartesian().alias("spot"))
    targets = right.select(
        struct("*").alias("b"), _grid_cell(geo.to_cartesian(), cell_size).alias("cell")
    )
    return (
        _explode_nearby_cells(probes, cell_size)
        .join(targets, "cell")
        .select("a", "b", geo.distance_m(col("a"), col("b")).alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def find_nearby_pairs(
    points: DataFrame, radius_m: float, period: Column | None = None
) -> DataFrame:
    """Return unique pairs within ``radius_m``, as structs ``a`` and ``b`` with ``distance_m``.

    Given an integer ``period``, only rows whose periods differ by at most one are paired.
    ``location_id`` must be unique per period. Dense cells are salted into blocks of about
    ``DENSE_THRESHOLD`` rows to spread the work across tasks. Each pair of blocks is joined once.
    """
    cell_size = 2 * (radius_m + _TOLERANCE_M)

    def build_cell_key(period: Column, cell: Column) -> Column:
        return struct(period.cast("bigint").alias("period"), cell.alias("cell"))

    position = geo.to_cartesian()
    cell_key = build_cell_key(
        lit(0) if period is None else period, _grid_cell(position, cell_size)
    )
    keyed = checkpoint(
        points.select(struct("*"), position, cell_key).toDF("row", "spot", "home")
    )
    block_counts = checkpoint(
        keyed.groupBy("home").agg(ceil(count("*") / DENSE_THRESHOLD).alias("blocks"))
    )
    block = pmod(xxhash64("row.location_id"), "blocks").alias("block")
    salted = keyed.join(block_counts, "home").select(
        "row", "spot", struct("home", block, "row.location_id").alias("place")
    )
    targets = salted.select("place.*", col("row").alias("b"))
    probes = (
        _explode_nearby_cells(salted, cell_size)
        .withColumn("ahead", explode(lit([0] if period is None else [0, 1])))
        .withColumn(
            "home", build_cell_key(col("place.home.period") + col("ahead"), col("cell"))
        )
        .filter(col("place.home") <= col("home"))
        .join(block_counts, "home")
    )
    first_block = when(col("place.home") == col("home"), col("place.block")).otherwise(
        0
    )
    probe_blocks = probes.withColumn(
        "block", explode(sequence(first_block, col("blocks") - 1))
    )

    # Fix the partition count: AQE would coalesce by the small input size, ignoring join fan-out.
    partition_args = (
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "home",
        "block",
    )
    return (
        probe_blocks.select("home", "block", "place", col("row").alias("a"))
        .repartition(*partition_args)
        .join(targets.repartition(*partition_args).hint("merge"), ["home", "block"])
        .filter(col("place") < struct("home", "block", "location_id"))
        .select("a", "b", geo.distance_m(col("a"), col("b")).alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def clique_cell(radius_m: float) -> Column:
    """Return a grid cell small enough that any two positions in it are within ``radius_m``."""
    return _grid_cell(
        geo.to_cartesian(), (geo.arc_to_chord_m(radius_m) - _TOLERANCE_M) / math.sqrt(3)
    )


def find_nearest_points(
    probes: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Find the nearest ``location_id`` within ``radius_m`` of each distinct ``lat``, ``lon``.

    Distances are rounded to whole metres for comparison and returned as ``distance_m``. Ties are
    broken by smallest id. Probes without a match are omitted.
    """
    position = struct("lat", "lon")
    sites = (
        points.groupBy("lat", "lon")
        .agg(F.min("location_id").alias("location_id"))
        .select(
            struct("location_id", "lat", "lon").alias("site"),
            geo.to_cartesian().alias("spot"),
        )
    )
    distinct_probes = probes.select("lat", "lon").distinct()
    cell_size = 2 * (radius_m + _TOLERANCE_M)
    probe_cells = _explode_nearby_cells(
        distinct_probes.select(
            position.alias("probe"), geo.to_cartesian().alias("spot")
        ),
        cell_size,
    )

    def build_sort_key(distance_m: Column) -> Column:
        return struct(
            floor(distance_m + 0.5).alias("distance_m"), col("site.location_id")
        )

    def select_best_matches(*candidate_dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(*candidate_dfs)
            .groupBy("probe")
            .agg(F.min("best").alias("best"))
        )

    distance_m = geo.distance_m(col("probe"), col("site"))
    matches = []
    while True:
        # Candidates are the smallest id of each dense cell and every site of the other cells.
        sites = checkpoint(sites.withColumn("cell", _grid_cell(col("spot"), cell_size)))
        dense_cells = checkpoint(
            sites.groupBy("cell")
            .agg(
                count("*").alias("size"),
                F.min("site").alias("site"),
                _bounding_box("spot").alias("box"),
            )
            .filter((col("size") > DENSE_THRESHOLD) & lit(cell_size > _TOLERANCE_M))
        )
        candidate_sites = union_by_name(
            sites.join(dense_cells, "cell", "anti"), dense_cells
        ).select("cell", "site")
        candidates = probe_cells.join(candidate_sites, "cell").filter(
            distance_m <= radius_m
        )
        matches.append(
            candidates.select("probe", build_sort_key(distance_m).alias("best"))
        )
        if dense_cells.isEmpty():
            return select_best_matches(*matches).select("probe.*", "best.*")

        # Search a dense cell only if its bounding box and smallest id could beat the best match.
        matches = [checkpoint(select_best_matches(*matches))]
        lower_bound = _distance_to_box(col("spot"), col("box")) - _TOLERANCE_M
        can_improve = coalesce(build_sort_key(lower_bound) < col("best"), lit(True)) & (
            lower_bound <= radius_m
        )
        cell_size /= _SUBDIVISIONS
        sites = sites.join(dense_cells, "cell", "semi")
        child_cells = sites.select(
            "cell", _grid_cell(col("spot"), cell_size).alias("child")
        ).distinct()
        probe_cells = checkpoint(
            probe_cells.join(dense_cells, "cell")
            .join(matches[0], "probe", "left")
            .filter(can_improve)
            .join(child_cells, "cell")
            .select("probe", "spot", col("child").alias("cell"))
        )


def with_proximity_components(
    points: DataFrame, radius_m: float, step: Column | None = None
) -> DataFrame:
    """Add ``component``, the connected component id in the graph linking rows within ``radius_m``.

    With ``step``, an integer such as the hour, rows are linked only if their steps are equal or
    adjacent. The graph's nodes are clique cells, so rows in the same cell need no edges.
    """
    keyed = points.withColumns(
        {"step": lit(0) if step is None else step, "clique": clique_cell(radius_m)}
    )
    keyed = checkpoint(keyed.withColumn("spot", geo.to_cartesian()))
    cell_keys = ["step", "clique"]
    cells = assign_node_ids(
        keyed.groupBy(*cell_keys).agg(_bounding_box("spot").alias("box")), *cell_keys
    )
    members = keyed.join(cells.drop("box"), cell_keys)

    max_chord_m = geo.arc_to_chord_m(radius_m)
    step_offsets = [0] if step is None else [-1, 0, 1]
    edges = _find_connected_cell_pairs(
        _find_candidate_positions(members, cells, max_chord_m, step_offsets),
        max_chord_m,
    )
    return with_components(members, edges).select(*points.columns, "component")


def _find_candidate_positions(
    members: DataFrame, cells: DataFrame, max_chord_m: float, step_offsets: list[int]
) -> DataFrame:
    """For each cell ``pair``, find positions within ``max_chord_m`` of the other's bounding box."""
    # A box's centre is at most max_chord_m / 2 from any position in the box.
    cell_size = 2 * (1.5 * max_chord_m + _TOLERANCE_M)
    centre = struct(
        *[((col("box.low")[i] + col("box.high")[i]) / 2).alias(i) for i in AXES]
    )
    boxes = cells.withColumn("shift", explode(lit(step_offsets))).select(
        (col("step") + col("shift")).alias("step"),
        _grid_cell(centre, cell_size).alias("cell"),
        col("node").alias("other"),
        "box",
    )
    node, other = col("node"), col("other")
    pair = struct(least(node, other).alias("a"), greatest(node, other).alias("b"))
    return (
        _explode_nearby_cells(
            members.select("node", "step", "spot").distinct(), cell_size
        )
        .join(boxes, ["step", "cell"])
        .filter(
            (node != other) & (_distance_to_box(col("spot"), col("box")) <= max_chord_m)
        )
        .select(
            pair.alias("pair"),
            lit("").alias("part"),
            (node < other).alias("in_a"),
            "spot",
        )
    )


def _find_connected_cell_pairs(candidates: DataFrame, max_chord_m: float) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) whose closest positions are within ``max_chord_m``.

    If both sides are dense, one position from each is tested first. If that fails, both sides are
    bisected, and each of the four combinations becomes a ``part`` with its remaining candidates.
    """
    part_keys, in_a = ["pair", "part"], col("in_a")
    edges = []
    while True:
        candidates = checkpoint(candidates)
        dense_parts = checkpoint(
            candidates.groupBy(*part_keys)
            .agg(least(count_if(in_a), count_if(~in_a)).alias("size"))
            .filter(col("size") > DENSE_THRESHOLD)
        )
        done = dense_parts.isEmpty()
        sparse = candidates if done else candidates.join(dense_parts, part_keys, "anti")
        b_positions = sparse.filter(~in_a).select(
            *part_keys, col("spot").alias("opposite")
        )
        in_range = _euclidean_distance(col("spot"), col("opposite")) <= max_chord_m
        edges.append(
            sparse.filter(in_a)
            .join(b_positions, part_keys)
            .filter(in_range)
            .select("pair")
        )
        if done:
            return union_by_name(*edges).select("pair.*").distinct()

        dense = candidates.join(dense_parts, part_keys, "semi")
        a = when(in_a, col("spot"))
        b = when(~in_a, col("spot"))
        sample_distances = dense.groupBy(*part_keys).agg(
            _euclidean_distance(F.min(a), F.min(b)).alias("gap")
        )
        edges.append(
            checkpoint(
                sample_distances.filter(col("gap") <= max_chord_m)
                .select("pair")
                .distinct()
            )
        )
        candidates = _bisect_pairs(
            checkpoint(dense.join(edges[-1], "pair", "anti")), max_chord_m
        )


def _bisect_pairs(candidates: DataFrame, max_chord_m: float) -> DataFrame:
    """Split both sides of each part across their longest axis, and pair up the halves."""
    side_keys = ["pair", "part", "in_a"]
    in_a = col("in_a")
    position = col("spot")
    low = col("box.low")
    high = col("box.high")
    axis_splits = [
        struct(
            (high[axis] - low[axis]).alias("length"),
            (position[axis] - low[axis] > high[axis] - position[axis])
            .cast("int")
            .alias("half"),
        )
        for axis in AXES
    ]
    bisected = candidates.join(
        candidates.groupBy(*side_keys).agg(_bounding_box("spot").alias("box")),
        side_keys,
    ).select(
        *side_keys, "spot", greatest(*axis_splits)["half"].cast("string").alias("half")
    )
    opposite_halves = bisected.groupBy(
        "pair", "part", (~in_a).alias("in_a"), col("half").alias("opposite")
    ).agg(_bounding_box("spot").alias("box"))
    part_suffix = when(in_a, concat("half", "opposite")).otherwise(
        concat("opposite", "half")
    )
    return (
        bisected.join(opposite_halves, side_keys)
        .filter(_distance_to_box(position, col("box")) <= max_chord_m)
        .select("pair", concat("part", part_suffix).alias("part"), "in_a", "spot")
    )


def _grid_cell(position: Column, cell_size: float) -> Column:
    return struct(*[floor(position[axis] / cell_size).alias(axis) for axis in AXES])


def _explode_nearby_cells(df: DataFrame, cell_size: float) -> DataFrame:
    """Explode each row into the eight ``cell`` values within half a cell of ``spot`` per axis."""

    def get_cell_index(axis: str, bit: int) -> Column:
        lower_index = floor(col("spot")[axis] / cell_size - 0.5)
        return (lower_index + bit_get("corner", lit(bit))).alias(axis)

    cell = struct(*[get_cell_index(axis, bit) for bit, axis in enumerate(AXES)])
    corners = df.withColumn("corner", explode(lit(list(range(8)))))
    return corners.withColumn("cell", cell).drop("corner")


def _bounding_box(position_col: str) -> Column:
    """Aggregate positions to the ``low`` and ``high`` corners of their bounding box."""
    low = struct(*[F.min(f"{position_col}.{axis}").alias(axis) for axis in AXES])
    high = struct(*[F.max(f"{position_col}.{axis}").alias(axis) for axis in AXES])
    return struct(low.alias("low"), high.alias("high"))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return _vector_norm([a[axis] - b[axis] for axis in AXES])


def _distance_to_box(position: Column, box: Column) -> Column:
    below = [box["low"][axis] - position[axis] for axis in AXES]
    above = [position[axis] - box["high"][axis] for axis in AXES]
    return _vector_norm(
        [greatest(*gaps, lit(0.0)) for gaps in zip(below, above, strict=True)]
    )


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))
