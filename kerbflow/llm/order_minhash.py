"""Word-level Order MinHash sketching and edit distance helpers for ``near_duplicates``."""

import numpy as np
import xxhash

from kerbflow.llm.hashing import mix64, random_keys

WORD_TYPE = np.dtype("<u4")

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Maximum number of array elements per batch, to limit memory use on long texts.
_CELLS = 2**21


def hash_words(text: str) -> np.ndarray:
    """Lowercase the text, split it on ASCII whitespace and hash each word."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxhash.xxh32_intdigest, words), WORD_TYPE, len(words))


def hash_shingles(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash each shingle of ``shingle_words`` words together with its occurrence index.

    The index makes repeated shingles distinct. A shorter, non-empty text yields a single shingle.
    """
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if width else 0
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = hashes * _GOLDEN_RATIO_64 + words[offset : offset + n_shingles]
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        occurrence_indices = np.arange(n_shingles) - sorted_hashes.searchsorted(
            sorted_hashes
        )
        hashes[np.argsort(hashes, kind="stable")] += mix64(
            occurrence_indices.astype(np.uint64)
        )
    return mix64(hashes)


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the shingle hashes."""
    return random_keys(count, seed) | 1


def compute_sketch(
    shingles: np.ndarray, permutations: np.ndarray, minima: int
) -> np.ndarray:
    """Hash each permutation's ``minima`` smallest shingles, in text order, into a bucket key."""
    minima = min(minima, len(shingles))
    if not minima:
        return np.empty(0, np.int64)
    batch_size = max(1, _CELLS // len(shingles))
    positions = np.concatenate(
        [
            np.sort(np.argpartition(batch[:, None] * shingles, minima - 1)[:, :minima])
            for batch in (
                permutations[start : start + batch_size]
                for start in range(0, len(permutations), batch_size)
            )
        ]
    )
    weights = _GOLDEN_RATIO_64 ** np.arange(1, minima + 1, dtype=np.uint64)
    return (shingles[positions] @ weights + permutations).view(np.int64)


def banded_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_distance``.

    For each successive edit count, track the furthest row reached on each diagonal of the
    alignment. The band includes only diagonals that can still reach the end within the limit.
    """
    target_diagonal = len(b) - len(a)
    # Distinct sentinels ensure that every run of matches terminates.
    padded_a = np.append(a.astype(np.int64), -1)
    padded_b = np.append(b.astype(np.int64), -2)
    unreached = -len(a) - len(b) - max_distance - 2
    centre = max_distance + 1
    furthest = np.full(2 * max_distance + 3, unreached)
    furthest[centre] = -1
    for edits in range(max_distance + 1 if abs(target_diagonal) <= max_distance else 0):
        remaining_edits = max_distance - edits
        band = np.arange(
            max(-edits, -len(a), target_diagonal - remaining_edits),
            min(edits, len(b), target_diagonal + remaining_edits) + 1,
        )
        indices = band + centre
        rows = np.maximum(
            np.maximum(furthest[indices], furthest[indices + 1]) + 1,
            furthest[indices - 1],
        )
        rows = np.minimum(rows, np.minimum(len(a), len(b) - band))
        active, stride = np.arange(len(band)), 4
        while len(active):
            lookahead = rows[active, None] + np.arange(stride)
            matches = padded_a.take(lookahead, mode="clip") == padded_b.take(
                lookahead + band[active, None], mode="clip"
            )
            all_match = matches.all(axis=1)
            rows[active] += np.where(all_match, stride, matches.argmin(axis=1))
            active = active[all_match]
            stride = max(4, min(16 * stride, _CELLS // max(1, len(active))))
        furthest[indices] = rows
        if furthest[target_diagonal + centre] == len(a):
            return edits
    return None
