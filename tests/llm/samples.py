"""Small test corpora. All words, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbflow.llm.corpus import configure_session
from tests.rows import make_df

WORDS = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeio", "dnt")
]

# Intentionally malformed or unusual inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Straße İstanbul ΟΔΟΣ ǅ ẹ́ ﬁn",
    "\U0001f6a6\U0001f6a6 交通 مرور a b c d e\u0085f",
    "nul\x00byte \x1c � it's 12,5% <|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y",
    "x" * 3000,
]


def prose(n_words: int, seed: int, line_words: int = 12) -> str:
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n_words)
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def edited(text: str, *positions: int, mark: str = "edit") -> str:
    """Return the text with the words at ``positions`` replaced."""
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering unusual and very long texts, duplicate rows, and duplicate, extreme and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(30_000, 1)),
        *[(21, prose(40, 2))] * 2,
        (22, prose(30, 3)),
        (22, prose(30, 4)),
        (-(2**63), prose(20, 5)),
        (2**63 - 1, prose(20, 6)),
        (None, prose(25, 7)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows.

    Use ``extra_cols`` to test column name collisions; each is filled with its own name.
    """
    df = make_df(configure_session(spark), rows, "doc_id bigint, text string")
    return df.withColumns({name: lit(name) for name in extra_cols}).repartition(3)


def as_ids(stored: bytes) -> list[int]:
    return np.frombuffer(stored, "<u4").tolist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.rows.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Arrow", "Pandas"))
