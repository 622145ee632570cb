"""Simple-8b encoding of unsigned 32-bit ids, in independently decodable blocks.

The top four bits of a 64-bit word select how many equal-width lanes share the other sixty. A lane
of all ones is an escape marker: its id is the next entry of a separate list. This prevents one
large id among small ones from forcing wide lanes on its neighbours.
"""

from typing import NamedTuple

import numpy as np

# Lanes per word and bits per lane, indexed by selector.
LANES = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK_IDS = 1024

_SELECTOR_SHIFT = np.uint64(60)
_BEYOND_BLOCK = 255
_NEIGHBOURS = 3
# Maximum lanes per word for each bit width, excluding the zero-run selectors.
_LANES_FOR_WIDTH = LANES[np.searchsorted(BITS, np.maximum(np.arange(34), 1))].astype(
    np.uint8
)


class EncodedIds(NamedTuple):
    """Encoded ids. ``blocks`` has one row per block with its id, word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode a non-empty array of ids, packing words greedily within each block."""
    # Use the bit length of id + 1 so that a regular id never collides with the escape marker.
    widths = np.frexp(ids + 1.0)[1].astype(np.uint8) * (ids > 0)
    escaped = np.flatnonzero(_should_escape(widths))
    widths[escaped] = 1
    values = ids.astype(np.uint64)
    values[escaped] = np.iinfo(np.uint64).max

    starts, selectors = _choose_words(widths)
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        packed = words[word_indices]
        bits = int(BITS[selector])
        for lane in range(LANES[selector]):
            packed |= (values[id_offsets + lane] & (2**bits - 1)) << (lane * bits)
        words[word_indices] = packed

    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    offsets = np.column_stack(
        [bounds, starts.searchsorted(bounds), escaped.searchsorted(bounds)]
    )
    return EncodedIds(words, ids[escaped], np.diff(offsets, axis=0))


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode complete blocks into ids. All words with the same selector are unpacked at once."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.intp)
    counts = LANES[selectors]
    starts = counts.cumsum() - counts
    ids = np.zeros(counts.sum(), np.uint32)
    escaped = [np.empty(0, np.int64)]
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        packed = words[word_indices]
        bits = int(BITS[selector])
        for lane in range(LANES[selector]):
            values = (packed >> (lane * bits)) & (2**bits - 1)
            ids[id_offsets + lane] = values
            escaped.append(id_offsets[values == 2**bits - 1] + lane)
    ids[np.sort(np.concatenate(escaped))] = escapes
    return ids


def _should_escape(widths: np.ndarray) -> np.ndarray:
    """Flag ids whose neighbours pack over twice as densely, since an escape costs half a word."""
    padded = np.pad(widths, _NEIGHBOURS, mode="edge")
    neighbour_max = np.zeros_like(widths)
    for shift in (*range(_NEIGHBOURS), *range(_NEIGHBOURS + 1, 2 * _NEIGHBOURS + 1)):
        np.maximum(
            neighbour_max, padded[shift : shift + len(widths)], out=neighbour_max
        )
    return _LANES_FOR_WIDTH.take(neighbour_max) > 2 * _LANES_FOR_WIDTH.take(widths)


def _choose_words(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and the selector of each word."""
    n_ids = len(widths)
    blocks = np.pad(widths, (0, -n_ids % BLOCK_IDS), constant_values=_BEYOND_BLOCK)
    blocks = np.pad(
        blocks.reshape(-1, BLOCK_IDS),
        ((0, 0), (0, LANES[0])),
        constant_values=_BEYOND_BLOCK,
    )
    # If a selector fits, so do all higher ones, so each fit decrements the best selector by one.
    max_widths = blocks[:, :BLOCK_IDS].copy()
    n_scanned = 1
    best_selectors = np.full(max_widths.shape, len(LANES), np.uint8)
    for lanes, bits in zip(LANES[::-1].tolist(), BITS[::-1].tolist(), strict=True):
        for offset in range(n_scanned, lanes):
            np.maximum(
                max_widths, blocks[:, offset : offset + BLOCK_IDS], out=max_widths
            )
        fits, n_scanned = max_widths <= bits, lanes
        if not fits.any():
            break
        best_selectors -= fits

    # Each word depends on the previous one, so vectorise across blocks instead.
    best_selectors = best_selectors.ravel()
    is_start = np.zeros(n_ids, bool)
    cursors = np.arange(0, n_ids, BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + LANES[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS != 0) & (cursors < n_ids)]
    starts = np.flatnonzero(is_start)
    return starts, best_selectors[starts]
