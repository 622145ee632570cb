"""Tests that JSON extraction matches Python's parser on both the plain-text and parsed paths."""

import json
import random

import pytest

from kerbflow.functions import json_values
from tests.rows import make_df, collect_sorted_tuples

KEYS = ["speed", "speed", "Speed", "top_speed", "speeds", "road", ":", "a b", ""]
# Synthetic values; those on the last line are deliberately invalid JSON.
VALUES = [
    *[
        "0",
        "41",
        "-3",
        "41.0",
        "0.95",
        "-0.5",
        "1e2",
        "9" * 18,
        "0.1234567890123456789",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "null",
        "true",
        "[7]",
        '{"speed":5}',
    ],
    *[
        '""',
        '"41"',
        '"speed"',
        '":1"',
        '"a,b}"',
        '"Größe 交通"',
        r'"\"speed\":9"',
        r'"\t"',
    ],
    *["041", "4.", ".5", "+1", "-", "1d", "NaN", '"a\tb"', '"open', ""],
]


def generate_json_texts(parent_keys: tuple[str, ...]) -> list[str]:
    rng, texts = random.Random(1), []
    for _ in range(4000):
        members = [
            f'"{rng.choice(KEYS)}":{rng.choice(VALUES)}'
            for _ in range(rng.randint(0, 3))
        ]
        text = "{" + ",".join(members) + "}"
        for key in rng.choice([parent_keys] * 8 + [(), ("speed",)]):
            text = f'{{"{key}":{text}}}'
        texts.append(
            rng.choice([text] * 8 + [f" {text}\n", text[:-1], text + "}", text + "x"])
        )
    large_object = "{" + ",".join(f'"speed":{number}' for number in range(20_000)) + "}"
    return [*texts, large_object, f'{{"road":{large_object}}}']


def parse_with_python(text: str, parent_keys: tuple[str, ...], key: str) -> tuple:
    try:
        members = json.loads(text, parse_constant=int)
    except ValueError:
        return False, False, None, None, None
    for parent_key in parent_keys:
        members = (
            members.get(parent_key) if isinstance(members.get(parent_key), dict) else {}
        )
    value = members.get(key)
    return (
        True,
        key in members,
        float(value) if type(value) in (int, float) else None,
        value if type(value) is int and value < 2**63 else None,
        value if type(value) is str else None,
    )


@pytest.mark.parametrize(
    "within, key", [((), "speed"), (("road",), "speed"), ((), ":")]
)
def test_extracted_values_match_python_parser(spark, within, key):
    texts = generate_json_texts(within)
    extracted_df = json_values.extract_fields(
        make_df(spark, enumerate(texts), "id bigint, text string"),
        "text",
        *within,
        valid=json_values.is_valid(),
        has=json_values.has(key),
        number=json_values.number(key),
        integer=json_values.integer(key),
        string=json_values.string(key),
    )
    for (_, *values), text in zip(
        collect_sorted_tuples(extracted_df.drop("text")), texts, strict=True
    ):
        assert tuple(values) == parse_with_python(text, within, key), text
