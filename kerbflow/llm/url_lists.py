"""Point-in-time URL filtering against blocklists and allowlists, as of each page's fetch time.

A list is a changelog of timestamped entries (``ENTRIES``). ``pattern`` is a host, which also
matches its subdomains, with an optional prefix of whole path segments, like ``example.org/forum``.
``action`` is ``block``, ``allow`` or ``remove``. An entry is active from ``effective_at`` until it
expires or its list has a newer entry for the pattern. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    sequence,
    struct,
    substring_index,
    transform,
    trim,
    unix_seconds,
    when,
    zeroifnull,
)

from kerbflow.llm.corpus import unwrap_rows
from kerbflow.operators.frames import with_columns_evaluated_once
from kerbflow.session import checkpoint

ENTRIES = """
    list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp
"""
# In ascending priority, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
PERIOD_DAYS = 30

_AUTHORITY_AND_PATH = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?([^/?#\\\s]*+)([^?#\s]*+)"
)
_SOUND_HOST = r"^(?:\[[0-9a-f:.]++\]|[\p{L}\p{N}_-][\p{L}\p{N}\p{M}._-]*+)$"


def build_validity_intervals(
    entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Build intervals of ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    The start is inclusive and the end exclusive; null means unbounded, so an undated entry has no
    lower bound. Entries with an unparseable pattern or unknown action are dropped, and the rest
    are deduplicated. Each pattern's history is partitioned by period for sorting.
    """
    host, path = _parse_host_and_path(col("pattern"))
    normalised = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        concat(host, path).alias("pattern"),
        array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("strength"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        col("expires_at").cast("timestamp"),
    )
    precedence = struct("strength", col("expires_at").isNull(), "expires_at")
    changes = (
        normalised.filter(col("pattern").isNotNull() & (col("strength") > 0))
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.max(precedence).alias("entry"))
        .withColumn("period", _period_index("valid_from", period_days))
    )
    keys = ["list_name", "pattern"]
    periods = changes.groupBy(*keys, "period").agg(F.min("valid_from").alias("first"))
    next_period_change = lead("first").over(Window.partitionBy(*keys).orderBy("period"))
    next_change = lead("valid_from").over(
        Window.partitionBy(*keys, "period").orderBy("valid_from")
    )
    intervals = changes.join(
        periods.withColumn("later", next_period_change), [*keys, "period"]
    ).select(
        *keys,
        element_at(lit(list(ACTIONS)), col("entry.strength").cast("int")).alias(
            "action"
        ),
        "valid_from",
        least(coalesce(next_change, "later"), "entry.expires_at").alias("valid_to"),
    )
    is_empty = coalesce(col("valid_to") <= col("valid_from"), lit(False))
    return intervals.filter((col("action") != "remove") & ~is_empty)


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Evaluate each capture's ``url`` against the entries active at its ``fetched_at``.

    Adds ``host``, ``verdict``, ``kept``, ``n_active`` (the number of matching active entries), and
    the winning entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. Precedence is
    longest host, then longest path, then block over allow, then greatest list name.

    The verdict is ``blocked``, ``allowed`` or ``unlisted``; it is ``bad_url`` for a null or
    unparseable URL and ``undated`` without a fetch time. ``kept`` is true only for allowed and
    unlisted rows. Duplicate rows are preserved. With no entries, all valid captures are unlisted;
    with no captures, the result is empty.

    The as-of join is an equi-join on pattern and period, so a capture is compared only with its
    own period's intervals, and a skewed host is split by time and then by adaptive query execution.
    """
    intervals = checkpoint(build_validity_intervals(entries, period_days))
    pattern_host = substring_index("pattern", "/", 1)
    max_labels, max_segments = intervals.agg(
        F.max(regexp_count(pattern_host, lit(r"\.")) + 1),
        F.max(regexp_count("pattern", lit("/"))),
    ).first()
    max_labels = max_labels or 1
    max_segments = max_segments or 0

    host, path = _parse_host_and_path(col("row.url").cast("string"))
    parsed = with_columns_evaluated_once(
        captures.select(struct("*").alias("row")),
        host=host,
        # Truncate to the depth of the deepest pattern; further segments cannot affect a match.
        path=substring_index(path, "/", max_segments + 1),
        at=col("row.fetched_at").cast("timestamp"),
    )
    capture_keys = ["host", "path", "at"]
    candidates = (
        parsed.select(*capture_keys)
        .dropna()
        .distinct()
        .select(
            *capture_keys,
            explode(_covering_patterns(max_labels, max_segments)).alias("pattern"),
            _period_index("at", period_days).alias("period"),
        )
    )
    overlaps = (_period_index("valid_from", period_days) <= col("period")) & (
        col("valid_to").isNull()
        | (col("period") <= _period_index("valid_to", period_days))
    )
    lookup_keys = candidates.select("pattern", "period").distinct()
    period_intervals = checkpoint(
        intervals.join(lookup_keys, "pattern").filter(overlaps)
    )

    is_active = coalesce(col("valid_from") <= col("at"), lit(True)) & coalesce(
        col("at") < col("valid_to"), lit(True)
    )
    precedence = struct(
        length(pattern_host), length("pattern"), col("action") == "block", "list_name"
    )
    best_match = max_by(struct(*intervals.columns), precedence)
    decisions = (
        candidates.join(period_intervals, ["pattern", "period"])
        .filter(is_active)
        .groupBy(*capture_keys)
        .agg(best_match.alias("entry"), F.count("*").alias("n"))
    )
    verdict = (
        when(col("host").isNull(), "bad_url")
        .when(col("at").isNull(), "undated")
        .when(col("entry.action") == "block", "blocked")
        .when(col("entry.action") == "allow", "allowed")
        .otherwise("unlisted")
    )
    return unwrap_rows(
        parsed.join(checkpoint(decisions), capture_keys, "left"),
        host=col("host"),
        verdict=verdict,
        kept=verdict.isin("allowed", "unlisted"),
        n_active=zeroifnull("n"),
        **{name: col("entry")[name] for name in intervals.columns if name != "action"},
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into its normalised host and path.

    The host is lowercased and stripped of user info, port and trailing dot, or null if invalid.
    """
    authority = lower(
        substring_index(regexp_extract(url, _AUTHORITY_AND_PATH, 1), "@", -1)
    )
    host = regexp_replace(authority, r"\.?(?::[0-9]*+)?$", "")
    path = regexp_replace(regexp_extract(url, _AUTHORITY_AND_PATH, 2), r"[/\\]+", "/")
    return regexp_substr(host, lit(_SOUND_HOST)), rtrim(path, lit("/"))


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Return every combination of ``host`` suffix and ``path`` prefix, up to the given depths."""

    def substrings(column: str, separator: str, first: int, last: int) -> Column:
        def substring_at(count: Column) -> Column:
            return call_function("substring_index", col(column), lit(separator), count)

        return array_distinct(transform(sequence(lit(first), lit(last)), substring_at))

    def with_paths(domain: Column) -> Column:
        return transform(
            substrings("path", "/", 1, max_segments + 1),
            lambda path: concat(domain, path),
        )

    return flatten(transform(substrings("host", ".", -max_labels, -1), with_paths))


def _period_index(timestamp_col: str, days: int) -> Column:
    """Return a timestamp's period index. Null (an unbounded start) sorts before all others."""
    return coalesce(floor(unix_seconds(timestamp_col) / (days * 86_400)), lit(-(2**62)))
