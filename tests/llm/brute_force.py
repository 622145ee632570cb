"""Brute-force reference implementations of the operators, shared across tests."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

from tests.rows import collect_sorted_tuples


def count_sequences(packed_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*chunks, strict=True)
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


def edit_distance(a: list, b: list) -> int:
    prev_row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        curr_row = [i]
        for j, right in enumerate(b):
            curr_row.append(
                min(
                    prev_row[j] + (left != right), prev_row[j + 1] + 1, curr_row[-1] + 1
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def brute_force_classes(texts: list[str]) -> list[tuple[int, int]]:
    words = [text.lower().split() for text in texts]
    shingles = [
        Counter(tuple(doc_words[i : i + 5]) for i in range(max(1, len(doc_words) - 4)))
        for doc_words in words
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] == cluster_ids[b] or shingles[a].keys().isdisjoint(
            shingles[b].keys()
        ):
            continue
        if (
            5 * (shingles[a] & shingles[b]).total()
            >= 4 * (shingles[a] | shingles[b]).total()
        ):
            if 5 * edit_distance(words[a], words[b]) <= max(
                len(words[a]), len(words[b])
            ):
                target_id, source_id = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    target_id if cluster_id == source_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return list(enumerate(cluster_ids))


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(card_digits: list[int]) -> bool:
    weighted = [digit * (1 + i % 2) for i, digit in enumerate(reversed(card_digits))]
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def find_reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def compute_base_findings(text: str | None) -> tuple:
    words = split_words(text)
    phrases = [
        ("mit", ["mit", "license"]),
        ("apache", ["apache", "license"]),
        ("gpl", ["general", "public", "license"]),
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches] or [None]
    return (
        len(words),
        len(matches),
        starts[0],
        starts[-1],
        sorted({label for _, label in matches}),
    )
