"""Tests that each pipeline stage takes effect. The name, email and toxic text are synthetic."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import edited, prose
from tests.rows import make_arrow_table, collect_sorted_tuples, values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string"
BOILERPLATE_FOOTER = "and if you have any questions write to"
TEXTS = {
    1: f"{prose(200, 1)} {BOILERPLATE_FOOTER}",
    2: f"{prose(200, 1)} {BOILERPLATE_FOOTER}",
    3: edited(f"{prose(200, 1)} {BOILERPLATE_FOOTER}", 50),
    4: None,
    5: "buy now " * 50,
    6: f"{prose(80, 2)} you worthless moron",
    7: f"{prose(80, 3)} {BOILERPLATE_FOOTER} kim@mail.example Zyxmor",
    8: prose(5000, 4),
}
WORDS_IN_OTHER_DOCS = {*TEXTS[1].split(), *TEXTS[8].split()}


def harmless(word: re.Match) -> str:
    """Return the expected sanitised form of a word: unchanged, generalised to its stem, or redacted.

    With only three documents, a word or stem absent from the others re-identifies the email address.
    """
    if word[0] in WORDS_IN_OTHER_DOCS:
        return word[0]
    stem = word[0][:3]
    return (
        f"{stem}*"
        if stem in {other[:3] for other in WORDS_IN_OTHER_DOCS if other[3:]}
        else "[REMOVED]"
    )


SANITISED_TEXT = (
    f"{re.sub('[a-z]+', harmless, prose(80, 3))} {BOILERPLATE_FOOTER} [EMAIL] [REMOVED]"
)


@pytest.fixture
def folder(tmp_path) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text), "mine")
        for doc_id, text in TEXTS.items()
    ]
    pq.write_table(
        make_arrow_table(rows + rows[-1:], SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    docs, doc_ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        doc_ids_by_stage[name] = values(docs, "doc_id")
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == {
        "quality_rules": [1, 2, 3, 7, 8, 8],
        "near_duplicates": [1, 7, 8],
        "pii": [1, 7, 8],
    }
    expected_texts = [TEXTS[1], SANITISED_TEXT, TEXTS[8]]
    assert [row[1:] for row in collect_sorted_tuples(docs)] == [
        (text, None, "web", len(text), "mine") for text in expected_texts
    ]


def test_packs_sanitised_texts(spark, folder, word_bpe):
    expected = []
    for doc_id, text in [(1, TEXTS[1]), (7, SANITISED_TEXT), (8, TEXTS[8])]:
        ids = np.array(word_bpe.ids(text) + [1], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start:][:4096]))
            for start in range(0, len(ids), 4096)
        ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, folder), "doc_id", "start", "ids_crc32"
        )
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    pq.write_table(make_arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
