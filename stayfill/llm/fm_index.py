"""FM-index over sequences of integer symbols, built and queried within a single task.

Backward search follows Ferragina and Manzini (2000). The wavelet tree uses a level-wise layout (Claude and
Navarro, 2012), and matching statistics fall back to parent intervals (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np


class WaveletTree:
    """A sequence stored as one packed bit vector per symbol bit, each supporting constant-time rank queries."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self.levels = []
        for bit in range(max(alphabet_size - 1, 1).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            blocks = np.packbits(
                np.pad(is_set, (0, 32 - len(symbols) % 32)), bitorder="little"
            ).view("<u4")
            counts = np.bitwise_count(blocks).astype(np.int64)
            # Each entry packs a block into its low 32 bits and the popcount of all earlier blocks into its high bits.
            self.levels.append(
                (
                    (np.cumsum(counts) - counts) << 32 | blocks,
                    len(symbols) - counts.sum(),
                )
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller entries plus the equal entries before the given position."""
        for bit, (entries, num_zeros) in enumerate(self.levels):
            entry = entries[positions >> 5]
            ones_before = (entry >> 32) + np.bitwise_count(
                entry & ((1 << (positions & 31)) - 1)
            )
            positions = positions - ones_before
            positions += (symbols >> bit & 1) * (num_zeros + ones_before - positions)
        return positions


class FMIndex:
    """Index of the sequences that ``offsets`` delimits in ``symbols``, with values in ``[0, alphabet_size)``.

    Neither the sequences nor their suffix array are stored. Matches never cross a sequence boundary.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, alphabet_size: int
    ) -> None:
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, self.common = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], alphabet_size + 1)
        next_smaller = self.size - _find_previous_smaller(self.common[::-1])[::-1]
        self.enclosing = np.stack([_find_previous_smaller(self.common), next_smaller])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_freq: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position that occurs at least ``min_freq`` times.

        ``min_freq`` has one value per sequence. All sequences are scanned backwards in lockstep. Each step extends
        a match to the left or, failing that, truncates it on the right to the next length with more occurrences.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start, pos = offsets[:-1], offsets[1:] - 1
        interval = np.repeat([[0], [self.size]], len(pos), axis=1)
        length = np.zeros(len(pos), np.int64)
        while (active := pos >= start).any():
            start, pos, interval, length, min_freq = (
                x[..., active] for x in (start, pos, interval, length, min_freq)
            )
            extended = self.transform.sorted_rank(
                symbols[pos].astype(np.int64) + 1, np.ascontiguousarray(interval)
            )
            matched = extended[1] - extended[0] >= min_freq
            should_advance = matched | (length == 0)
            boundary = np.where(
                self.common[interval[0]] >= self.common[interval[1]],
                interval[0],
                interval[1],
            )
            interval = np.where(
                matched, extended, self.enclosing.take(boundary, axis=1)
            )
            length = np.where(matched, length + 1, self.common[boundary])
            match_lengths[pos] = length
            pos = pos - should_advance
        return match_lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its zero-padded longest common prefix (LCP) array.

    Each zero in the text is treated as a distinct sentinel.
    """
    size = len(text)
    ranks = [np.where(text == 0, np.arange(size), text.astype(np.int64) + size)]
    while True:
        prefix_length = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-prefix_length] += ranks[-1][prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        dense_ranks = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=-1) != 0, dtype=np.int32
        )
        if dense_ranks[-1] == size:
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = dense_ranks
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(ranks)))


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each entry's previous smaller value, or 0 for zeros. The first value must be zero."""
    nearest = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
