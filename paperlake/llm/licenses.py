"""Detect license texts and notices in documents, even when reflowed, commented out or edited.

Texts are normalized to lowercase letters and digits and fingerprinted by winnowing (Schleimer, Wilkerson and
Aiken, 2003). An inverted index of template fingerprints selects candidate regions. Only those regions are
aligned word by word with the template, in a band around the diagonals of the matching fingerprints
(Chao, Pearson and Miller, 1992). The alignment gives the match span and the template coverage.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paperlake.llm.batches import (
    to_code_points,
    expand_ranges,
    find_run_starts,
    apply_text_udf,
)
from paperlake.llm.license_templates import TEMPLATES, Template

MAX_TEMPLATE_CHARACTERS = 8 << 20

_NGRAM_SIZE = 10
_WINDOW_SIZE = 8
_BAND_MARGIN = 12
_MATCH, _MISMATCH, _GAP = 2, -1, -1

_WORD = re.compile(r"[^\W_]+")
_REQUIRED = re.compile(r"\{(.*?)\}", re.DOTALL)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FILTER_SIZE = 1 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
    text_column: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add or replace the column ``output`` with the licenses detected in each row's full text.

    Each match is a struct of ``license``, ``coverage`` (the fraction of template words matched, at least
    ``min_coverage``), ``start`` and exclusive ``end`` (zero-based code point offsets). Matches are in text
    order and never overlap: conflicts are resolved by alignment score, then coverage, then template order.

    Null, empty or unmatched text gives an empty list. The index is bounded by ``MAX_TEMPLATE_CHARACTERS``
    and sent to every task, so texts are not shuffled. Duplicate rows are kept; empty input gives empty output.
    """
    index = TemplateIndex(templates, min_coverage)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(index.scan(texts.to_pylist()), _MATCHES_TYPE)

    return apply_text_udf(documents, text_column, output, scan_batch, _MATCHES_TYPE)


class Alignment(NamedTuple):
    """A local alignment spanning the document's words from ``first`` to ``stop`` (exclusive)."""

    score: int
    matches: int
    first: int
    stop: int


class TemplateIndex:
    """Tokenized templates and an inverted index of their fingerprints, sorted by hash."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        texts = [template.text for template in templates]
        self._licenses = [template.license for template in templates]
        self._words = list(map(_split_words, texts))
        min_length = min((sum(map(len, words)) for words in self._words), default=0)
        if min_length < _NGRAM_SIZE or sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates need {_NGRAM_SIZE} letters each, and at most {MAX_TEMPLATE_CHARACTERS} in all"
            )
        self._required = [
            set(_split_words(" ".join(_REQUIRED.findall(text)))) for text in texts
        ]
        self._min_coverage = min_coverage
        self._window = min(_WINDOW_SIZE, min_length - _NGRAM_SIZE + 1)

        hashes, template_ids, positions = winnow(texts, self._window)
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._templates = template_ids[order]
        self._places = positions[order]
        self._seeds = np.array(
            [len(set(hashes[template_ids == i].tolist())) for i in range(len(texts))]
        )
        self._may_be_known = np.zeros(_FILTER_SIZE, bool)
        self._may_be_known[hashes % _FILTER_SIZE] = True

    def scan(self, texts: list[str]) -> list[list[tuple[str, float, int, int]]]:
        bands_by_doc = [[] for _ in texts]
        for doc_id, *band in self._candidates(texts):
            bands_by_doc[doc_id].append(band)
        return [
            self._best_matches(text, bands) if bands else []
            for text, bands in zip(texts, bands_by_doc)
        ]

    def _candidates(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document index, template index, min diagonal, max diagonal) per cluster of shared fingerprints.

        An edit changes every fingerprint that overlaps it, so a cluster needs only a third of ``min_coverage``.
        """
        hashes, doc_ids, positions = winnow(texts, self._window)
        prefiltered = np.flatnonzero(self._may_be_known[hashes % _FILTER_SIZE])
        starts, stops = (
            np.searchsorted(self._hashes, hashes[prefiltered], side)
            for side in ("left", "right")
        )
        range_ids, postings = expand_ranges(starts, stops - starts)
        hits = prefiltered[range_ids]
        pairs = doc_ids[hits] * len(self._words) + self._templates[postings]
        diagonals = positions[hits] - self._places[postings]

        order = np.lexsort((diagonals, pairs))
        splits = np.union1d(
            find_run_starts(pairs[order]),
            np.flatnonzero(np.diff(diagonals[order]) > _BAND_MARGIN) + 1,
        )
        for cluster in np.split(order, splits)[1:]:
            doc_id, template_id = divmod(int(pairs[cluster[0]]), len(self._words))
            if (
                len(set(hashes[hits[cluster]].tolist()))
                >= self._seeds[template_id] * self._min_coverage / 3
            ):
                yield doc_id, template_id, int(diagonals[cluster[0]]), int(
                    diagonals[cluster[-1]]
                )

    def _best_matches(
        self, text: str, bands: list[list[int]]
    ) -> list[tuple[str, float, int, int]]:
        words, candidates = _split_words(text), []
        for template_id, low, high in bands:
            pattern = self._words[template_id]
            for score, hits, start, stop in align_in_band(
                pattern, words, low - _BAND_MARGIN, high + _BAND_MARGIN
            ):
                if hits >= self._min_coverage * len(pattern) and self._required[
                    template_id
                ].issubset(words[start:stop]):
                    candidates.append(
                        (-score, -hits / len(pattern), template_id, start, stop)
                    )

        spans = [word.span() for word in _WORD.finditer(text)] if candidates else []
        covered, selected = np.zeros(len(words), bool), []
        for _, negative_coverage, template_id, start, stop in sorted(candidates):
            if not covered[start:stop].any():
                covered[start:stop] = True
                selected.append(
                    (
                        self._licenses[template_id],
                        -negative_coverage,
                        spans[start][0],
                        spans[stop - 1][1],
                    )
                )
        return sorted(selected, key=lambda match: match[2])


def winnow(texts: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimum of every ``window`` consecutive n-gram hashes, with its text index and word position.

    Two texts that share ``window`` consecutive n-grams are guaranteed to share a fingerprint. The texts are
    concatenated, but windows that cross a text boundary are dropped, so each is fingerprinted independently.
    """
    case_folded = _build_case_fold_table()[to_code_points(" ".join(texts))]
    offsets = np.flatnonzero(case_folded)
    code_points = case_folded[offsets]
    hashes = np.zeros(max(len(code_points) - _NGRAM_SIZE + 1, 0), np.uint32)
    for shift in range(_NGRAM_SIZE):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 16

    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    text_starts = np.searchsorted(
        offsets, np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    )
    boundary_windows = (
        text_starts[1:, None] - np.arange(1, _NGRAM_SIZE + window - 1)
    ).ravel()
    minima = np.delete(
        minima,
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < len(minima))],
    )
    selected = minima[find_run_starts(minima)].astype(np.uint32)

    text_ids = np.searchsorted(text_starts, selected, "right") - 1
    word_positions = np.cumsum(np.diff(offsets, prepend=-2) > 1)
    return (
        hashes[selected],
        text_ids,
        word_positions[selected] - word_positions[text_starts[text_ids]],
    )


def align_in_band(
    template: list[str], words: list[str], low: int, high: int
) -> list[Alignment]:
    """Run banded Smith-Waterman over the cells where ``low <= word index - template index <= high``.

    Returns the best alignment for each start position, so repeated matches within one band are all found.
    """
    empty_cell, best_by_start = (0, 0, 0), {}
    prev_cells: dict[int, tuple[int, int, int]] = {}
    for row, template_word in enumerate(template):
        cells = {}
        for column in range(max(row + low, 0), min(row + high + 1, len(words))):
            score, matches, start = prev_cells.get(column - 1) or (0, 0, column)
            if words[column] == template_word:
                cells[column] = (score + _MATCH, matches + 1, start)
                best_by_start[start] = max(
                    best_by_start.get(start, empty_cell),
                    Alignment(*cells[column], column + 1),
                )
            else:
                gap_score, *gap_path = max(
                    prev_cells.get(column, empty_cell),
                    cells.get(column - 1, empty_cell),
                )
                cell = max(
                    (score + _MISMATCH, matches, start), (gap_score + _GAP, *gap_path)
                )
                if cell[0] > 0:
                    cells[column] = cell
        prev_cells = cells
    return list(best_by_start.values())


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to zero if it is not alphanumeric."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.zeros(len(characters), np.uint32)
    is_alnum = np.strings.isalnum(characters)
    table[is_alnum] = [
        ord(character.lower()[0]) for character in characters[is_alnum].tolist()
    ]
    return table
