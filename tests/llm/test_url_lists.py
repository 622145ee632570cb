"""Test point-in-time URL lists against a per-capture log replay. All hosts and lists are synthetic."""

import random

import pytest

from kerbflow.llm import url_lists
from kerbflow.llm.url_lists import (
    ACTIONS,
    ENTRIES,
    evaluate_captures,
    build_validity_intervals,
)
from tests.llm.samples import uses_python_udf
from tests.rows import at, make_df, collect_sorted_tuples

CAPTURE_SCHEMA = "number bigint, url string, fetched_at timestamp"
MICROSECOND_S = 1e-6


def verdicts(
    spark, captures: list[tuple], entries: list[tuple], **options
) -> list[str]:
    captures_df = make_df(
        spark, [(n, *capture) for n, capture in enumerate(captures)], CAPTURE_SCHEMA
    )
    evaluated_df = evaluate_captures(
        captures_df, make_df(spark, entries, ENTRIES), **options
    )
    return [
        verdict
        for _, verdict in collect_sorted_tuples(evaluated_df, "number", "verdict")
    ]


def compute_expected_verdict(
    host: str, path: str, fetched_at, entries: list[tuple]
) -> str:
    def precedence_key(entry: tuple) -> tuple:
        return entry[3], ACTIONS.index(entry[2]), entry[4] or at(day=9999)

    latest_entries = {
        entry[:2]: entry
        for entry in sorted(entries, key=precedence_key)
        if entry[3] <= fetched_at
    }
    matches = [(0, 0, "unlisted")]
    for _, pattern, action, _, expires_at in latest_entries.values():
        domain = pattern.split("/")[0]
        prefix = pattern.removeprefix(domain)
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{prefix}/"
        )
        if (
            is_match
            and action != "remove"
            and (expires_at is None or fetched_at < expires_at)
        ):
            matches.append((len(domain), len(prefix), f"{action}ed"))
    return max(matches)[2]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "a.example", "block", at(day=0), None),
        ("spam", "A.Example.", " Allow ", at(day=100), at(day=110)),
        ("spam", "a.example", "block", at(day=200), None),
        ("spam", "a.example", "allow", at(day=200), None),
        ("spam", "a.example", "remove", at(day=201), None),
        (None, "https://b.example/x/", "block", None, None),
        (None, "https://b.example/x/", "block", None, None),
        ("spam", "c.example", "block", at(day=5), at(day=5)),
        ("spam", None, "block", at(), None),
        ("spam", "d.example", None, at(), None),
    ]
    assert collect_sorted_tuples(
        build_validity_intervals(make_df(spark, entries, ENTRIES))
    ) == [
        ("", "b.example/x", "block", None, None),
        ("spam", "a.example", "allow", at(day=100), at(day=110)),
        ("spam", "a.example", "block", at(day=0), at(day=100)),
        ("spam", "a.example", "block", at(day=200), at(day=201)),
    ]


@pytest.mark.parametrize("period_days", [1, 30])
def test_verdicts_match_log_replay(spark, period_days):
    rng = random.Random(6)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "ba.example", "b.example"]
    paths = ["", "/forum", "/forum/old", "/forums"]
    entries = [
        (
            rng.choice(["spam", "abuse"]),
            rng.choice(hosts[:4]) + rng.choice(paths),
            rng.choice(ACTIONS),
            at(day=(day := rng.randrange(0, 100, 5))),
            rng.choice([None, at(day=day + 10)]),
        )
        for _ in range(80)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), at(day=rng.randrange(120)))
        for _ in range(600)
    ]
    expected = [compute_expected_verdict(*fetch, entries) for fetch in fetches]
    captures = [
        (f"https://{host}{path}?q=1", fetched_at) for host, path, fetched_at in fetches
    ]
    assert set(expected) == {"allowed", "blocked", "unlisted"}
    assert verdicts(spark, captures, entries, period_days=period_days) == expected


def test_interval_boundaries_and_edge_case_urls(spark):
    cases = [
        ("http://bad.example", at(8, 0, -MICROSECOND_S), "unlisted"),
        ("http://bad.example", at(8), "blocked"),
        ("http://bad.example", at(8), "blocked"),
        ("http://bad.example", at(9, 0, -MICROSECOND_S), "blocked"),
        ("http://bad.example", at(9), "unlisted"),
        (" HTTPS://someone@WWW.Bad.Example.:8080//a#b", at(8), "blocked"),
        ("bad.example/" + "deep/" * 20_000, at(8), "blocked"),
        ("http://bad.example@good.example/bad.example", at(8), "unlisted"),
        ("http://notbad.example", at(8), "unlisted"),
        ("http://[2001:db8::1]:80/", at(8), "unlisted"),
        ("http://bad.example", None, "undated"),
        ("http:///", at(8), "bad_url"),
        ("", at(8), "bad_url"),
        (None, None, "bad_url"),
    ]
    entries = [("spam", "bad.example", "block", at(8), at(9))]
    assert verdicts(spark, [case[:2] for case in cases], entries) == [
        case[2] for case in cases
    ]


def test_preserves_extra_columns_and_uses_no_python_udf(spark, monkeypatch):
    monkeypatch.setattr(url_lists, "checkpoint", lambda df: df)
    captures_df = make_df(spark, [(1, "http://a.example/x", at(8))], CAPTURE_SCHEMA)
    captures_df = captures_df.selectExpr(
        "*", "1 AS path", "2 AS at", "3 AS row", "4 AS verdict"
    )
    entries_df = make_df(spark, [("spam", "a.example", "block", at(), None)], ENTRIES)
    evaluated_df = evaluate_captures(captures_df, entries_df)
    assert not uses_python_udf(evaluated_df)
    assert collect_sorted_tuples(
        evaluated_df, "path", "at", "row", "verdict", "kept", "n_active", "valid_from"
    ) == [(1, 2, 3, "blocked", False, 1, at())]


def test_empty_inputs(spark):
    assert verdicts(spark, [("http://a.example", at())], []) == ["unlisted"]
    assert verdicts(spark, [], [("spam", "a.example", "block", at(), None)]) == []
