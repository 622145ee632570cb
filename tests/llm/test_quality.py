"""Tests for the quality ledger, policies and ablations against row-by-row Python references."""

import random
import re
from collections import Counter

import pytest

from kerbflow.llm import quality
from kerbflow.llm.quality import CURRENT_POLICY, RULES, Policy, Rule, rule_mask
from tests.llm.samples import WORDS, documents, sort_rows, make_edge_case_rows, prose
from tests.rows import make_df, collect_sorted_tuples, values

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each rule name to a text built to fail only that rule.
LOW_QUALITY_TEXTS = {
    "few_words": prose(9, 1),
    "repeated_windows": f"{prose(12, 1)} {prose(60, 2)} {prose(12, 1)}",
    "symbols": prose(60, 1).replace("a", "#"),
    "duplicate_lines": prose(96, 1, line_words=96)
    + "\nread more" * 2
    + "\nread more\nend",
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 4 for word in WORDS[:20]),
    "letterless_words": f"{prose(20, 1)} 1 2 3 4 5 6 7 8 9",
    "shouting": prose(30, 1).upper(),
    "exclamations": prose(30, 1) + "!!!!",
    "bullet_lines": "- " + prose(48, 1).replace("\n", "\n- "),
    "ellipsis_lines": prose(48, 1).replace("\n", "...\n"),
    "broken_characters": prose(30, 1) + "��",
    "insults": f"{prose(100, 1)} you pathetic Idiot!",
}


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def keeps(policy: Policy, failures: int) -> bool:
    return (
        not failures & policy.hard
        and (failures & policy.soft).bit_count() <= policy.tolerated
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "#",
        "\U0001f6a6\t",
        " ",
        "\x1c",
        "\v",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts, 100))
    ledger_df = quality.build_ledger(
        documents(spark, rows, "words", "lines", "failures")
    )
    assert collect_sorted_tuples(ledger_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    texts = [
        *[LOW_QUALITY_TEXTS[rule.name] for rule in RULES],
        prose(10, 1),
        prose(5000, 2),
    ]
    ledger_df = quality.build_ledger(documents(spark, enumerate(texts)))
    masks = [1 << rule.bit for rule in RULES]
    assert collect_sorted_tuples(ledger_df, "doc_id", "failures") == list(
        enumerate([*masks, 0, 0])
    )


def test_policies_apply_to_stored_ledger_without_text(spark, tmp_path):
    two_soft_failures = LOW_QUALITY_TEXTS["bullet_lines"] + "!" * 9
    texts = [
        prose(50, 1),
        LOW_QUALITY_TEXTS["exclamations"],
        LOW_QUALITY_TEXTS["insults"],
        two_soft_failures,
        None,
    ]
    ledger_df = quality.build_ledger(documents(spark, enumerate(texts)))
    stored_df = quality.write_ledger(ledger_df, tmp_path / "ledger")
    assert "text" not in stored_df.columns
    for policy, expected_ids in [
        (quality.BASE_POLICY, [0, 1, 2, 3]),
        (quality.PROSE_POLICY, [0, 1, 2]),
        (CURRENT_POLICY, [0, 1]),
    ]:
        accepted_df = quality.apply_policy(stored_df, policy).filter("kept")
        assert collect_sorted_tuples(accepted_df, "doc_id", "policy_version") == [
            (doc_id, policy.version) for doc_id in expected_ids
        ]
    comparison_df = quality.compare_policies(
        stored_df, quality.PROSE_POLICY, CURRENT_POLICY
    )
    assert collect_sorted_tuples(comparison_df.filter("kept_before != kept_now")) == [
        (True, False, 1, 103, rule_mask("insults"))
    ]


def test_ablations_match_reevaluation_without_each_rule(spark):
    rng = random.Random(4)
    evaluated_mask = rule_mask(*[rule.name for rule in RULES])
    failure_masks = [
        sum(1 << rule.bit for rule in RULES if rng.random() < 0.1) for _ in range(400)
    ]
    rows = [(failures, evaluated_mask, 3) for failures in failure_masks]
    ledger_df = make_df(
        spark, rows, "failures bigint, evaluated bigint, n_words bigint"
    )
    expected = []
    for rule in RULES:
        mask = 1 << rule.bit
        n_rescued = sum(
            keeps(CURRENT_POLICY, f & ~mask) - keeps(CURRENT_POLICY, f)
            for f in failure_masks
        )
        expected.append(
            (
                rule.bit,
                sum(f & mask > 0 for f in failure_masks),
                n_rescued,
                3 * n_rescued,
            )
        )
    ablations_df = quality.compute_rule_ablations(ledger_df)
    assert (
        collect_sorted_tuples(
            ablations_df, "bit", "n_failing", "n_rescued", "words_rescued"
        )
        == expected
    )


def test_missing_rules_and_duplicate_rule_bits_raise(spark):
    docs_df = documents(spark, [(1, prose(50, 1))])
    with pytest.raises(Exception, match="lacks rules"):
        quality.apply_policy(quality.build_ledger(docs_df, RULES[:2])).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(docs_df, [*RULES, Rule(0, "again", "true")])


def test_filtering_preserves_schema_and_accepted_rows(spark):
    docs_df = documents(
        spark, make_edge_case_rows(), "n_words", "failures", "row", "words"
    )
    filtered_df = quality.filter_documents(docs_df)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert collect_sorted_tuples(filtered_df) == [
        row
        for row in collect_sorted_tuples(docs_df)
        if compute_quality_metrics(row[1])[0] >= 10
    ]


def test_empty_input(spark):
    assert quality.filter_documents(documents(spark, [])).isEmpty()
    assert (
        values(
            quality.compute_rule_ablations(quality.build_ledger(documents(spark, []))),
            "rule",
        )
        == []
    )
