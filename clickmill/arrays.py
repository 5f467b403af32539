"""NumPy helpers shared by executor tasks. Ragged arrays are stored as flat values plus offsets, as in Arrow."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def salted_hash(keys: np.ndarray, *salts: int) -> np.ndarray:
    """Hash the keys to unsigned 64-bit integers. Different salts give uncorrelated hashes."""
    seed = np.zeros(1, np.uint64)
    for salt in salts:
        seed = splitmix64(~seed + np.uint64(salt % (1 << 64)))
    return splitmix64(keys.astype(np.uint64, copy=False) + seed)
