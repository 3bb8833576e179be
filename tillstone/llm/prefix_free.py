"""Build a suffix array for the strings in a single task using prefix-free parsing (Boucher et al., 2019).

A trigger is a window whose rolling hash falls below a threshold. A phrase spans from one trigger to the end of the
next, so identical text is split into identical phrases regardless of position. The distinct phrases form the
dictionary, and the sequence of phrases forms the parse. No phrase suffix longer than a trigger is a prefix of another.
Text suffixes can therefore be sorted by their phrase suffixes, with ties broken by the parse suffixes that follow.
"""

import numpy as np

from tillstone.llm.arrays import to_binary_array, flatten, ranges_to_mask, expand_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 15


def rolling_hashes(data: np.ndarray, width: int, least_of: int = 1) -> np.ndarray:
    """Return the minimum Karp-Rabin hash of the ``least_of`` consecutive ``width``-byte windows at each position.

    Positions whose windows would extend past the end of the data are set to 0.
    """
    overlap = width + least_of - 2
    powers, inverses = (
        np.cumprod(np.full(_WINDOWS_PER_STEP + overlap + 1, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    result = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - overlap, _WINDOWS_PER_STEP):
        chunk = data[start : start + _WINDOWS_PER_STEP + overlap]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * inverses[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * powers[
            width : len(prefix_sums)
        ]
        n_windows = 1
        while n_windows < least_of:
            step = min(n_windows, least_of - n_windows)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_windows = n_windows + step
        result[start : start + len(hashes)] = hashes
    return result


def window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a ``width``-byte window fits within its string."""
    return ranges_to_mask(offsets[-1], offsets[:-1], offsets[1:] - width + 1)


def parse_phrases(
    data: np.ndarray, offsets: np.ndarray, width: int, spacing: int
) -> tuple[np.ndarray, ...]:
    """Return each phrase's start, stop and string index. About 1 in ``spacing`` ``width``-byte windows is a trigger."""
    is_start = (
        rolling_hashes(data, width) <= np.uint64((2**64 - 1) // spacing)
    ) & window_mask(offsets, width)
    is_start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_start)
    string_ids = np.searchsorted(offsets, starts, "right") - 1
    next_starts = np.append(starts, len(data))[1:]
    return starts, np.minimum(next_starts + width, offsets[string_ids + 1]), string_ids


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the 1-based inverse suffix array by prefix doubling.

    Suffixes that share their first ``depth`` symbols may have the same rank.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    prefix_len = 1
    while prefix_len < min(depth, suffix_lengths.max(initial=0)):
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        ranks_per_key = 63 // rank_bits
        for shift in range(prefix_len, prefix_len * ranks_per_key, prefix_len):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        prefix_len = prefix_len * ranks_per_key
    return ranks


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, depth: int, width: int = 4, spacing: int = 12
) -> np.ndarray:
    """Return the start positions of all suffixes of at least ``depth`` bytes, sorted by their first ``depth`` bytes."""
    starts, stops, string_ids = parse_phrases(data, offsets, width, spacing)
    encoded = extract_substrings(data, starts, stops).dictionary_encode()
    dictionary, dict_offsets = flatten(encoded.dictionary)
    phrase_offsets = dict_offsets[encoded.indices.to_numpy()]

    dict_ranks = suffix_ranks(dictionary, dict_offsets, depth)
    parse_ranks = suffix_ranks(
        dict_ranks[phrase_offsets], np.searchsorted(starts, offsets), depth
    )
    next_parse_ranks = np.append(
        parse_ranks[1:] * (string_ids[1:] == string_ids[:-1]), 0
    )

    positions = np.flatnonzero(window_mask(offsets, depth))
    phrase_idx = np.searchsorted(starts, positions, "right") - 1
    phrase_suffix_ranks = dict_ranks[
        phrase_offsets[phrase_idx] + positions - starts[phrase_idx]
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks[phrase_idx])
    ]


def extract_substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray):
    """Return the given byte ranges as an Arrow binary array. Ranges may overlap."""
    sizes = stops - starts
    chunks = [
        slice(i, i + _WINDOWS_PER_STEP)
        for i in range(0, len(starts) + 1, _WINDOWS_PER_STEP)
    ]
    values = np.concatenate(
        [data[expand_ranges(starts[chunk], sizes[chunk])] for chunk in chunks]
    )
    return to_binary_array(values, np.append(0, np.cumsum(sizes)))


def find_common_prefix_runs(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the boundaries of the runs in ``suffix_array`` whose suffixes share their first ``depth`` bytes."""
    windows = np.ndarray(
        max(len(data) - depth + 1, 0),
        f"S{depth}",
        np.ascontiguousarray(data),
        strides=(1,),
    )
    is_boundary = np.ones(len(suffix_array) + 1, bool)
    for start in range(0, len(suffix_array), _WINDOWS_PER_STEP):
        prefixes = windows[suffix_array[start : start + _WINDOWS_PER_STEP + 1]]
        is_boundary[start + 1 : start + len(prefixes)] = prefixes[1:] != prefixes[:-1]
    return np.flatnonzero(is_boundary)
