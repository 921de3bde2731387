"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystroem features (Williams and Seeger, 2001)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperlake.llm.batches import (
    slice_by_size,
    to_code_points,
    expand_ranges,
    find_run_starts,
)

_CHARACTERS_PER_BLOCK = 8192
_CELLS_PER_SLICE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each subsequence occurrence is packed into one integer sort key: word index, then hash, then gap count.
_HASH_BITS, _GAP_BITS = 40, 4
_FILTER_BITS = 20

# Kernel values below this threshold are set to zero, leaving only a few landmarks per word.
_SPARSITY_THRESHOLD = 0.01


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        product = np.zeros(row_count)
        for start in range(0, len(self.rows), _CELLS_PER_SLICE):
            rows, columns, values = (
                array[start : start + _CELLS_PER_SLICE] for array in self
            )
            np.add.at(product, rows, values * weights[columns])
        return product


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including word boundaries.

    A subsequence may skip up to ``max_gaps`` characters, each of which multiplies its weight by ``decay``.
    The kernel raises the cosine similarity of two words' weight vectors to each of the ``degrees`` and sums
    the results. A low degree matches misspellings, while a high one separates a word from similar benign words.
    """

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.95
    degrees: tuple[int, ...] = (2, 8)

    def features(self, words: list[str]) -> SparseMatrix:
        """Return a matrix with one L2-normalized row per word and one column per subsequence hash."""
        code_points = to_code_points("".join([f" {word} " for word in words])).astype(
            np.uint64
        )
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
        )
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            span = offsets[-1]
            window_count = max(len(code_points) - span, 0)
            hashes = code_points[:window_count] * _HASH_MULTIPLIER
            for offset in offsets:
                hashes = (
                    hashes + code_points[offset : offset + window_count]
                ) * _HASH_MULTIPLIER
            keys = word_ids[:window_count] << _HASH_BITS | hashes >> (64 - _HASH_BITS)
            occurrences.append(
                (keys << _GAP_BITS | (span - self.length + 1))[
                    word_ids[:window_count] == word_ids[span:]
                ]
            )
        occurrences = np.sort(np.concatenate(occurrences)).view(np.int64)

        run_starts = find_run_starts(occurrences >> _GAP_BITS)
        weights = (self.decay ** np.arange(self.max_gaps + 1))[
            occurrences & ((1 << _GAP_BITS) - 1)
        ]
        values = np.add.reduceat(weights, run_starts)
        keys = occurrences[run_starts] >> _GAP_BITS
        rows = keys >> _HASH_BITS
        return SparseMatrix(
            rows,
            keys & ((1 << _HASH_BITS) - 1),
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )


class LandmarkIndex:
    """An inverted index from subsequence hashes to the landmark words that input words are compared against."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]) -> None:
        self.kernel, self.words = kernel, words
        landmarks, hashes, values = kernel.features(words)
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._starts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._landmarks = landmarks[order]
        self._values = values[order]

    def __len__(self) -> int:
        """Return the number of columns produced by ``compare``: one per (degree, landmark) pair."""
        return len(self.kernel.degrees) * len(self.words)

    def compare(self, words: pa.Array) -> SparseMatrix:
        """Compute the per-degree kernel terms between each word (row) and each landmark."""
        empty = SparseMatrix(
            np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32)
        )
        return SparseMatrix(
            *map(np.concatenate, zip(empty, *self._compare_in_blocks(words)))
        )

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps ``compare`` output to features whose dot products approximate the kernel."""
        gram = np.zeros((len(self), len(self)))
        rows, columns, values = self.compare(pa.array(self.words, pa.string()))
        gram[columns // len(self.words) * len(self.words) + rows, columns] = values
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > _SPARSITY_THRESHOLD] / np.sqrt(
            eigenvalues[eigenvalues > _SPARSITY_THRESHOLD]
        )

    def _compare_in_blocks(self, words: pa.Array) -> Iterator[SparseMatrix]:
        landmark_count = len(self.words)
        degrees = np.array(self.kernel.degrees, np.float32)
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self._hashes >> (_HASH_BITS - _FILTER_BITS)] = True
        for block in slice_by_size(
            pc.utf8_length(words).to_numpy() + 2, _CHARACTERS_PER_BLOCK
        ):
            rows, hashes, values = self.kernel.features(words[block].to_pylist())
            candidates = np.flatnonzero(
                prefix_filter[hashes >> (_HASH_BITS - _FILTER_BITS)]
            )
            entries = np.searchsorted(self._hashes[:-1], hashes[candidates])
            counts = self._counts[entries] * (
                self._hashes[entries] == hashes[candidates]
            )
            candidate_idx, postings = expand_ranges(self._starts[entries], counts)
            flat_idx = (rows[candidates] * landmark_count)[
                candidate_idx
            ] + self._landmarks[postings]
            cosines = np.bincount(
                flat_idx, values[candidates][candidate_idx] * self._values[postings]
            )
            flat_idx = np.flatnonzero(
                cosines > _SPARSITY_THRESHOLD ** (1 / degrees.min())
            )
            terms = cosines[flat_idx, None].astype(np.float32) ** degrees
            pair_idx, degree_idx = np.nonzero(terms > _SPARSITY_THRESHOLD)
            rows = flat_idx[pair_idx] // landmark_count + block.start
            columns = degree_idx * landmark_count + flat_idx[pair_idx] % landmark_count
            yield SparseMatrix(
                rows.astype(np.int32),
                columns.astype(np.int32),
                terms[pair_idx, degree_idx],
            )
