"""Quality rules, evaluated once into a ledger of per-document metrics and failure bitmasks.

Scanning the text is the expensive step. Downstream steps only need the ledger: a policy is a pair
of bitmasks, and the impact of each rule is derived from the counts per distinct failure mask.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    regexp_count,
    size,
    split,
    struct,
    when,
)

from kerbflow.llm.corpus import batch_udf, select_texts, unwrap_rows, wrap_rows
from kerbflow.operators.frames import with_columns_evaluated_once

WINDOW_WORDS = 5

# Common English insults. Other languages need their own list.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "degenerate",
    "disgusting",
    "dumbass",
    "filth",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

_WORD_METRICS = (
    "n_words",
    "word_chars",
    "n_upper_words",
    "n_letterless_words",
    "n_insults",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """A quality rule whose bit is set when the SQL predicate ``fails`` is true for the metrics.

    Stored ledgers persist across code versions, so a bit must never change meaning: add a new rule
    to change a threshold.
    """

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "duplicate_lines", "n_dup_lines > 1 and 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
    Rule(6, "letterless_words", "100 * n_letterless_words > 30 * n_words"),
    Rule(7, "shouting", "100 * n_upper_words > 40 * n_words"),
    Rule(8, "exclamations", "100 * n_exclamations > 10 * n_words"),
    Rule(9, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "ellipsis_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(11, "broken_characters", "100 * n_broken_chars > word_chars"),
    Rule(12, "insults", "n_insults > 1 and 200 * n_insults > n_words"),
)


def rule_mask(*names: str, rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``hard`` rule and at most ``tolerated`` ``soft`` rules."""

    version: int
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column, evaluated: Column) -> Column:
        """Return whether a document passes. Fails if any of the policy's rules wasn't evaluated."""
        required_mask = self.hard | self.soft
        passes = (failures.bitwiseAND(self.hard) == 0) & (
            bit_count(failures.bitwiseAND(self.soft)) <= self.tolerated
        )
        return when(
            evaluated.bitwiseAND(required_mask) == required_mask, passes
        ).otherwise(
            raise_error(f"the ledger lacks rules that policy {self.version} needs")
        )


BASE_POLICY = Policy(1, rule_mask("few_words", "repeated_windows"))
PROSE_POLICY = Policy(
    2,
    hard=BASE_POLICY.hard
    | rule_mask(
        "symbols",
        "duplicate_lines",
        "letterless_words",
        "shouting",
        "broken_characters",
    ),
    soft=rule_mask(
        "short_words", "long_words", "exclamations", "bullet_lines", "ellipsis_lines"
    ),
    tolerated=1,
)
CURRENT_POLICY = Policy(
    3, PROSE_POLICY.hard | rule_mask("insults"), PROSE_POLICY.soft, tolerated=1
)


def build_ledger(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    insults: Collection[str] = INSULTS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, and ``failures`` and ``evaluated`` bitmasks.

    Words are split on ASCII whitespace. A null or empty text scores 0 on every metric and fails
    ``few_words``. Long texts are not truncated. Null ids and duplicate rows are preserved, other
    columns are ignored, and empty input gives an empty ledger.
    """
    return _with_quality_metrics(select_texts(documents), rules, insults).drop("text")


def write_ledger(ledger: DataFrame, path: str) -> DataFrame:
    """Write the ledger to a new directory as Parquet and read it back."""
    ledger.write.parquet(str(path))
    return ledger.sparkSession.read.schema(ledger.schema).parquet(str(path))


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return ledger.withColumns(
        {"kept": verdict(policy), "policy_version": lit(policy.version)}
    )


def verdict(policy: Policy) -> Column:
    """Return a boolean column that is true for ledger rows that pass ``policy``."""
    return policy.keeps(col("failures"), col("evaluated"))


def filter_documents(
    documents: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
    insults: Collection[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged, in a single scan with no shuffle."""
    return unwrap_rows(
        _with_quality_metrics(wrap_rows(documents), rules, insults).filter(
            verdict(policy)
        )
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count each rule's failing documents, and the documents and words recovered by disabling it.

    ``always_with`` is the bitmask of other rules that all of the failing documents also fail, any
    of which makes this rule redundant. ``ever_with`` has the rules that at least one of them fails.
    """
    rule_structs = array(*[struct(lit(rule.name), lit(rule.bit)) for rule in rules])
    mask_counts = _aggregate_by_failure_mask(ledger).select(
        "*", inline(rule_structs).alias("rule", "bit")
    )
    other_failures = expr("failures & ~shiftleft(1L, bit)")
    fails_rule = col("failures") != other_failures
    is_recovered = policy.keeps(other_failures, col("evaluated")) & ~verdict(policy)
    return mask_counts.groupBy("bit", "rule").agg(
        F.sum(col("n_documents") * fails_rule.cast("int")).alias("n_failing"),
        F.sum(col("n_documents") * is_recovered.cast("int")).alias("n_rescued"),
        F.sum(col("n_words") * is_recovered.cast("int")).alias("words_rescued"),
        bit_and(when(fails_rule, other_failures)).alias("always_with"),
        bit_or(when(fails_rule, other_failures)).alias("ever_with"),
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by ``kept_before`` and ``kept_now``, and OR their failure masks."""
    verdicts = (
        verdict(old_policy).alias("kept_before"),
        verdict(new_policy).alias("kept_now"),
    )
    return (
        _aggregate_by_failure_mask(ledger)
        .groupBy(*verdicts)
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_words").alias("n_words"),
            bit_or("failures").alias("failures"),
        )
    )


def _aggregate_by_failure_mask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures", "evaluated").agg(
        count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _with_quality_metrics(
    df: DataFrame, rules: Sequence[Rule], insults: Collection[str]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern)).cast("bigint")

    def count_lines(predicate) -> Column:
        return size(F.filter("lines", predicate)).cast("bigint")

    fields, insults = ", ".join(f"{name}: bigint" for name in _WORD_METRICS), list(
        insults
    )
    word_metrics_udf = batch_udf(
        lambda batch: _compute_word_metrics(batch, insults), f"struct<{fields}>"
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    metrics = with_columns_evaluated_once(
        with_columns_evaluated_once(
            df.withColumn("words", word_metrics_udf("text")), lines=lines
        ),
        **{name: col("words")[name] for name in _WORD_METRICS},
        n_symbols=count_matches(r"[#*$%&|<>]"),
        n_exclamations=count_matches("!"),
        n_broken_chars=count_matches(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
        n_lines=size("lines").cast("bigint"),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("bigint"),
        n_bullet_lines=count_lines(lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")),
        n_ellipsis_lines=count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
    )
    failure_bits = [expr(rule.fails).cast("bigint") * (1 << rule.bit) for rule in rules]
    return metrics.drop("words", "lines").withColumns(
        {
            "failures": sum(failure_bits, lit(0)).cast("bigint"),
            "evaluated": lit(sum(1 << bit for bit in bits)).cast("bigint"),
        }
    )


def _compute_word_metrics(batch: pa.Array, insults: list[str]) -> pa.StructArray:
    """Compute ``_WORD_METRICS`` for each text, evaluating each distinct word once per batch."""
    tokens = pc.ascii_split_whitespace(batch)
    is_word = pc.not_equal(tokens.values, "")
    doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    encoded = tokens.values.filter(is_word).dictionary_encode()
    distinct_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    def sum_per_document(word_values: pa.Array) -> np.ndarray:
        weights = word_values.to_numpy(zero_copy_only=False)[word_ids]
        return np.bincount(doc_indices, weights, len(batch)).astype(np.int64)

    normalized = pc.ascii_trim(pc.utf8_lower(distinct_words), ".,;:!?\"'()")
    metrics = (
        np.bincount(doc_indices, minlength=len(batch)),
        sum_per_document(pc.utf8_length(distinct_words)),
        sum_per_document(pc.utf8_is_upper(distinct_words)),
        sum_per_document(pc.invert(pc.match_substring_regex(distinct_words, r"\pL"))),
        sum_per_document(pc.is_in(normalized, pa.array(insults, normalized.type))),
        np.bincount(
            doc_indices[_in_repeated_window(word_ids, doc_indices)],
            minlength=len(batch),
        ),
    )
    return pa.StructArray.from_arrays(metrics, _WORD_METRICS)


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs at least twice in the same document.

    N-grams are compared one word at a time and pruned as soon as their prefix is unique.
    """
    end_doc_indices = doc_indices[WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    group_ids = doc_indices[starts]
    for offset in range(WINDOW_WORDS):
        keys = group_ids * len(word_ids) + word_ids[starts + offset]
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
