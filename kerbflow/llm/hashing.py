"""Hashing of whole arrays inside tasks."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def random_keys(count: int, seed: int) -> np.ndarray:
    """Unsigned 64-bit integers that depend on the seed alone, on any machine and in any version."""
    start = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(start + np.arange(1, count + 1, dtype=np.uint64))
