"""Test identifier detection against reference regexes, and disclosure scores against known counts.

All names, addresses and numbers in these tests are synthetic.
"""

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.identifiers import find_identifiers
from kerbflow.llm.sanitisation import DisclosureLimits, compute_disclosures, sanitise
from tests.llm.brute_force import find_reference_identifiers
from tests.llm.samples import documents, sort_rows, make_edge_case_rows, prose
from tests.rows import collect_sorted_tuples

FRAGMENTS = [
    *"019a.-+ ()@_\U0001f6a6٣",
    "255",
    "256",
    "1.2.3",
    "x@y.zz",
    "4111 1111 ",
    "+44 20",
]
MIN_DOCUMENTS_LIMITS = DisclosureLimits(min_documents=3)


@pytest.fixture(scope="module")
def clinic(spark):
    """Corpus where one email always co-occurs with a rare name, a rare postcode and common words."""
    letters = [
        f"write to Zyxmor at z@mail.example in 94117 today {prose(3, n)}"
        for n in range(3)
    ]
    case_variant = (
        "Write to ZYXMOR at Z@MAIL.EXAMPLE in 94117 today a b c d e f g h i Zyxmor"
    )
    one_off_mentions = [
        "write to Quovar at q@mail.example today",
        "Zyxmor is also a brand of soap",
    ]
    filler_texts = [
        f"write to us at home in 941{20 + n} today {prose(30, n)}" for n in range(58)
    ]
    return documents(
        spark,
        enumerate([*letters, case_variant, *one_off_mentions, *filler_texts]),
        "spans",
        "digest",
    )


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_reference_identifiers(text)


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1", "a@", "+1 "):
        find_identifiers(fragment * 100_000 + " @ (")
    assert time.process_time() - start_time < 10


def test_disclosure_scores_match_known_counts(clinic):
    rows_by_form = {
        row.form: row
        for row in compute_disclosures(clinic, MIN_DOCUMENTS_LIMITS).collect()
    }
    name_row = rows_by_form["zyxmor"]
    assert (name_row.n_together, name_row.n_entity, name_row.n_form) == (4, 4, 5)
    assert (name_row.disclosure, name_row.information) == pytest.approx(
        (math.log2(64 / 5), 4)
    )
    assert {form for form, row in rows_by_form.items() if row.risky} == {
        "zyxmor",
        "zyx*",
        "94117",
    }


def test_quasi_identifiers_are_generalised_or_removed(clinic):
    original_texts = dict(collect_sorted_tuples(clinic, "doc_id", "text"))
    result = {
        row.doc_id: row for row in sanitise(clinic, MIN_DOCUMENTS_LIMITS).collect()
    }
    assert result[3].text == (
        "Write to [REMOVED] at [EMAIL] in 941* today a b c d e f g h i [REMOVED]"
    )
    assert [
        (kind, original_texts[3][start:end]) for kind, start, end in result[3].spans
    ] == [
        ("email", "Z@MAIL.EXAMPLE"),
        ("generalised", "94117"),
        ("removed", "ZYXMOR"),
        ("removed", "Zyxmor"),
    ]
    assert result[4].text == "write to Quovar at [EMAIL] today"
    assert all(
        (result[n].text, result[n].spans) == (original_texts[n], [])
        for n in range(5, 64)
    )


def test_rare_name_is_redacted_when_email_occurs_once(clinic):
    sanitised_df = sanitise(clinic).filter("doc_id IN (4, 5)")
    assert collect_sorted_tuples(sanitised_df, "doc_id", "text") == [
        (4, "write to [REMOVED] at [EMAIL] today"),
        (5, "Zyxmor is also a brand of soap"),
    ]


def test_name_far_from_email_is_counted_and_redacted(spark):
    body = prose(200, 1)
    letters = [f"Dear Zyxmor {body} z@mail.example"] * 2 + [
        f"Dear {body} Zyxmor z@mail.example"
    ]
    docs_df = documents(spark, enumerate(letters + [f"Dear {body}"] * 20))
    name_row = compute_disclosures(docs_df).filter("form = 'zyxmor'").first()
    assert (name_row.n_together, name_row.n_entity, name_row.n_form) == (3, 3, 3)
    assert collect_sorted_tuples(
        sanitise(docs_df).filter("doc_id < 4"), "doc_id", "text"
    ) == [
        (0, f"Dear [REMOVED] {body} [EMAIL]"),
        (1, f"Dear [REMOVED] {body} [EMAIL]"),
        (2, f"Dear {body} [REMOVED] [EMAIL]"),
        (3, f"Dear {body}"),
    ]


def test_all_names_before_long_email_list_are_redacted(spark):
    names = [f"Quovar{n}" for n in range(3000)]
    emails = [f"member{n}@mail.example" for n in range(3000)]
    docs_df = documents(spark, enumerate([" ".join(names + emails), prose(30, 1)]))
    text = sanitise(docs_df).filter("doc_id = 0").first().text
    assert text.split() == ["[REMOVED]"] * 3000 + ["[EMAIL]"] * 3000


def test_lower_strictness_preserves_terms_that_also_occur_elsewhere(clinic):
    sanitised_df = sanitise(clinic, DisclosureLimits(strictness=1), spans=None)
    assert sanitised_df.columns == clinic.columns
    assert (
        sanitised_df.filter("doc_id = 0")
        .first()
        .text.startswith("write to Zyxmor at [EMAIL] in 941* ")
    )


def test_sanitises_edge_case_rows(spark):
    long_text = prose(30_000, 1)
    expected_redactions = {
        "\U0001f6a6 10.0.0.255, 10.0.0.256": "\U0001f6a6 [IP], 10.0.0.256",
        "4111-1111-1111-1111 or 4111-1111-1111-1112": "[CARD] or 4111-1111-1111-1112",
        "call +1 (202) 555-0143.": "call [PHONE].",
        "root@10.1.2.3 overlaps": "[EMAIL] overlaps",
        f"{long_text} end@mail.example": f"{long_text} [EMAIL]",
    }
    rows = make_edge_case_rows() + [(None, text) for text in expected_redactions] * 2
    sanitised_df = sanitise(
        documents(spark, rows, "row", "forms", "result"), MIN_DOCUMENTS_LIMITS
    )
    assert collect_sorted_tuples(sanitised_df, "doc_id", "text", "forms") == sort_rows(
        (doc_id, expected_redactions.get(text, text), "forms") for doc_id, text in rows
    )


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).isEmpty()
