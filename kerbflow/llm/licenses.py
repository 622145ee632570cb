"""License scanning with prioritised signature rules, using only built-in Spark functions.

A single-pass keyword prefilter selects the signatures to run on each text. When detections
overlap, the more specific one wins: "GNU Lesser General Public License v2.1" is reported as one
license, not three. Only match positions are shuffled, never the text itself.
"""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from kerbflow.llm.corpus import digest, origin, select_texts
from kerbflow.llm.license_signatures import (
    BASE_PHRASES,
    CONFIDENCE,
    SIGNATURES,
    Priority,
    Signature,
)
from kerbflow.operators.frames import with_columns_evaluated_once

# Every non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

_DOCUMENT_COLUMNS = ("doc_id", "digest", "origin", "n_words")
_RULES_SCHEMA = """
    array<struct<rule: int, label: string, keyword: string, pattern: string, priority: int,
    confidence: double>>
"""
# Base phrases have the lowest priority, so they never suppress a signature.
_BASE_PRIORITY = 0


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected licenses for each input row.

    ``detections`` lists unsuppressed matches, with zero-based ``start`` and ``end`` word offsets.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise all base phrase matches,
    regardless of suppression. ``labels`` is the sorted union of detection and base labels, and
    ``score`` is the highest detection confidence, or 0 if there are no detections.

    Null or empty texts have no words or labels; long texts are scanned in full. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    is_base = col("priority") == _BASE_PRIORITY
    is_detection = col("label").isNotNull() & ~is_base & ~col("suppressed")
    detection = struct("start", "end", "label", "rule")
    return (
        find_signatures(documents, signatures)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.min("copies").alias("copies"),
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start"))).alias("first_word"),
            F.max(when(is_base, col("start"))).alias("last_word"),
            sort_array(collect_set(when(is_base, col("label")))).alias("base_labels"),
            sort_array(collect_set(when(is_base | is_detection, col("label")))).alias(
                "labels"
            ),
            zeroifnull(F.max(when(is_detection, col("confidence")))).alias("score"),
            sort_array(collect_list(when(is_detection, detection))).alias("detections"),
        )
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("digest", "origin", "copies")
    )


def find_signatures(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return every rule match with its ``start`` and ``end`` offsets and a ``suppressed`` flag.

    A match is suppressed if it overlaps a higher-priority match, or is contained in one of equal
    priority that is longer or has an earlier rule. Each document also has one row with a null rule.
    Duplicate rows within an input partition (``origin``) are merged and counted in ``copies``.
    """
    keywords = sorted({entry[1] for entry in (*BASE_PHRASES, *signatures)})
    # Unicode lowercasing is faster and preserves word boundaries. It can only loosen the prefilter.
    tokenised = with_columns_evaluated_once(
        select_texts(documents).select("*", origin()),
        words=_extract_words(lower("text")),
    )
    tokenised = with_columns_evaluated_once(
        tokenised,
        digest=digest(),
        n_words=F.size("words").cast("bigint"),
        keywords=array_intersect("words", lit(keywords)),
    )
    ascii_lowered_words = _extract_words(
        translate("text", ascii_uppercase, ascii_lowercase)
    )
    normalised = concat(array_join(ascii_lowered_words, " "), lit(" "))
    keyword_hits = with_columns_evaluated_once(
        tokenised, normalised=when(F.size("keywords") > 0, normalised)
    ).select(
        *_DOCUMENT_COLUMNS,
        "normalised",
        explode(array_append("keywords", "")).alias("keyword"),
    )
    # Safe to broadcast: the rules are defined in code, so their size does not depend on the data.
    rules = broadcast(_build_rule_table(documents.sparkSession, signatures))
    candidates = keyword_hits.join(rules, "keyword", "left")

    # Wrap matches in pipes and split into alternating gaps and matches; spaces give the word counts.
    segments = split(regexp_replace("normalised", col("pattern"), lit("|$0|")), r"\|")
    gap_size_pairs = transform(
        "sizes",
        lambda size, i: struct(get("sizes", i - 1).alias("gap"), size.alias("size")),
    )
    matches = (
        with_columns_evaluated_once(
            candidates, sizes=transform(segments, _count_spaces)
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "rule",
            "label",
            "priority",
            "confidence",
            posexplode_outer(gap_size_pairs),
        )
        .filter(col("rule").isNull() | (col("pos") % 2 == 1))
    )
    distinct_matches = matches.groupBy(*matches.columns).agg(count("*").alias("copies"))

    cumulative_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "rule").orderBy("pos")
    match_spans = (
        distinct_matches.repartition(*_DOCUMENT_COLUMNS)
        .withColumn(
            "end", F.sum(col("col.gap") + col("col.size")).over(cumulative_window)
        )
        .withColumn("start", col("end") - col("col.size"))
    )
    return match_spans.withColumn("suppressed", _is_suppressed()).drop("pos", "col")


def _extract_words(lowercase_text: Column) -> Column:
    return regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _build_rule_table(
    spark: SparkSession, signatures: Sequence[Signature]
) -> DataFrame:
    rules = [
        *signatures,
        *[Signature(*phrase, _BASE_PRIORITY) for phrase in BASE_PHRASES],
    ]
    records = [
        rule._asdict()
        | {
            "rule": rule_id,
            "pattern": f"(?<![^ ])(?:{rule.pattern}) ",
            "confidence": CONFIDENCE.get(rule.priority),
        }
        for rule_id, rule in enumerate(rules)
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(records)), _RULES_SCHEMA))
    )


def _is_suppressed() -> Column:
    """Flag suppressed matches with one window pass per direction, avoiding pairwise comparison."""
    document_window = Window.partitionBy(*_DOCUMENT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = document_window.orderBy("start", desc("end"), "rule")
    following_window = document_window.orderBy(desc("start"), "end", desc("rule"))
    start = col("start")
    end = col("end")
    priority = col("priority")
    suppression_checks = [
        when(
            priority == level,
            (F.max(when(priority == level, end)).over(preceding_window) >= end)
            | (F.max(when(priority > level, end)).over(preceding_window) > start)
            | (F.min(when(priority > level, start)).over(following_window) < end),
        )
        for level in map(int, Priority)
    ]
    return coalesce(*suppression_checks, lit(False))
