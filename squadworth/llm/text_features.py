"""Extract hashed word and character n-gram features from a batch of texts as sparse count matrices.

Texts are concatenated into windows of bounded size, and a long text spans several overlapping windows. This lets NumPy
work on large arrays while keeping its memory use independent of text or word length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

WINDOW_CHARACTERS = 2**17
SPACE = ord(" ")
# 2^32 divided by the golden ratio, the standard Fibonacci hashing multiplier for mixing into the high bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseCounts(NamedTuple):
    """A partial sparse count matrix: text ``rows[k]`` has the features ``buckets[starts[k]:starts[k + 1]]``."""

    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of features for each entry in ``rows``."""
        return np.diff(self.starts, append=len(self.buckets))

    def add_product(self, weights: np.ndarray, totals: np.ndarray) -> None:
        """Multiply by ``weights``, shaped (class, bucket), and add in place to ``totals``, shaped (text, class)."""
        for class_index, class_weights in enumerate(weights):
            sums = np.add.reduceat(
                class_weights.take(self.buckets), self.starts, dtype=np.float64
            )
            np.add.at(totals[:, class_index], self.rows, sums)


@dataclass(frozen=True)
class Featurizer:
    """Hashes the character n-grams within each word, padded by a space on both sides, into ``2**bits`` buckets.

    With ``letters_only``, words are lowercased runs of letters; otherwise they are split on whitespace.
    ``whole_words`` adds a feature for each word, plus one shared feature for consecutive duplicate words, which a
    bag of words cannot otherwise capture.
    """

    bits: int
    longest_gram: int
    letters_only: bool = False
    whole_words: bool = False

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 2**self.bits

    def counts(self, texts: Iterable[str]) -> Iterator[SparseCounts]:
        """Yield partial feature counts that sum to the full matrix. Texts without words have no features."""
        hasher = _WordHasher()
        for rows, starts, codes in _iter_windows(
            map(str.lower, texts) if self.letters_only else texts, self.longest_gram
        ):
            codes = self._blanked.take(codes)
            word_features = (
                hasher.read(codes[:WINDOW_CHARACTERS], rows, starts)
                if self.whole_words
                else ()
            )
            for offsets, hashes in (*self._grams(codes), *word_features):
                bounds = np.searchsorted(offsets, starts)
                nonempty = np.diff(bounds, append=len(offsets)) > 0
                if nonempty.any():
                    yield SparseCounts(
                        rows[nonempty],
                        bounds[nonempty],
                        (hashes >> (32 - self.bits)).astype(np.intp),
                    )

    @cached_property
    def _blanked(self) -> np.ndarray:
        """A lookup table that maps word delimiters to a space and all other code points to themselves."""
        all_codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = all_codes.view("U1")
        in_word = (
            np.strings.isalpha(characters)
            if self.letters_only
            else ~np.strings.isspace(characters)
        )
        return np.where(in_word, all_codes, SPACE)

    def _grams(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and hashes for each n-gram length, excluding n-grams that start in the overlap."""
        in_word = codes != SPACE
        hashes = (codes + HASH_MULTIPLIER) * HASH_MULTIPLIER
        is_valid = in_word
        for length in range(1, self.longest_gram + 1):
            if length > 1:
                hashes = (hashes[:-1] + codes[length - 1 :]) * HASH_MULTIPLIER
                is_valid = (
                    in_word[:-1] | in_word[1:]
                    if length == 2
                    else is_valid[:-1] & in_word[length - 2 : -1]
                )
            offsets = np.flatnonzero(is_valid[:WINDOW_CHARACTERS])
            yield offsets, hashes.take(offsets)


class _WordHasher:
    """Hashes words across consecutive windows. A word is emitted in the window that contains its trailing space.

    Uses a polynomial rolling hash, so a prefix from earlier windows can be carried over as if it were one character.
    """

    def __init__(self):
        self._begun, self._last_word = None, -1

    def read(
        self, codes: np.ndarray, rows: np.ndarray, starts: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (end offsets, hashes) for completed words, then for consecutive duplicates, which share hash 0."""
        values = np.append(np.uint32(self._begun or 0), codes)
        in_word = np.append(self._begun is not None, codes != SPACE)
        word_starts, word_ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        powers = np.cumprod(np.full(len(values), HASH_MULTIPLIER), dtype=np.uint32)
        inverses = np.cumprod(
            np.full(len(values), pow(int(HASH_MULTIPLIER), -1, 2**32), np.uint32),
            dtype=np.uint32,
        )
        prefix_sums = np.append(
            np.uint32(0), np.cumsum(values * inverses, dtype=np.uint32)
        )
        raw_hashes = (prefix_sums[word_ends] - prefix_sums[word_starts]) * powers[
            word_ends - 1
        ]
        self._begun = raw_hashes[-1] if in_word[-1] else None
        is_complete = word_ends < len(values)
        offsets = word_ends[is_complete] - 2
        hashes = raw_hashes[is_complete] * HASH_MULTIPLIER
        word_keys = np.append(
            self._last_word, rows[np.searchsorted(starts, offsets) - 1] << 32 | hashes
        )
        self._last_word, duplicate_offsets = (
            word_keys[-1],
            offsets[np.diff(word_keys) == 0],
        )
        return [
            (offsets, hashes),
            (duplicate_offsets, np.zeros(len(duplicate_offsets), np.uint32)),
        ]


def _iter_windows(
    texts: Iterable[str], overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window, yield the text indices, the offset of each text's leading space, and the code points."""
    first_row = 0
    for batch in _batch_texts(texts):
        rows = first_row + np.arange(len(batch))
        joined = f" {' '.join(batch)} "
        starts = np.cumsum([0, *(len(text) + 1 for text in batch[:-1])])
        for offset in range(0, len(joined), WINDOW_CHARACTERS):
            window = joined[offset : offset + WINDOW_CHARACTERS + overlap]
            yield rows, starts - offset, np.frombuffer(
                window.encode("utf-32-le"), "<u4"
            )
        first_row += len(batch)


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Yield batches of consecutive texts that fill at least half a window. The last batch may be smaller."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if 2 * size >= WINDOW_CHARACTERS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
