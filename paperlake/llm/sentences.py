"""Tokenize a batch of texts into sentences of normalized words, stored in flat arrays."""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperlake.llm.batches import SLICE_BYTES, slice_by_size, find_run_starts

# Longer words and sentences are split, so text without spaces or punctuation is still fully counted.
MAX_WORD_CHARACTERS = 48
MAX_SENTENCE_WORDS = 32

_SENTENCE_END = r"[.!?]\s+|[\n。！？]"
_NOT_LETTER = re.compile(r"[\W\d_]+")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_MIN_SPELT_OUT_LETTERS = 3

# Pairs of adjacent words to merge into a single word.
SplitWordPairs = frozenset[tuple[str, str]]


@dataclass(frozen=True)
class Sentences:
    """Tokenized texts, with words deduplicated per sentence. ``words`` is the vocabulary; the other arrays hold indices."""

    words: pa.Array
    word_of_token: np.ndarray
    sentence_of_token: np.ndarray
    text_of_sentence: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_pairs: SplitWordPairs = frozenset()
    ) -> Sentences:
        """Tokenize texts into lowercase, letter-only words, so "I.d.i.o.t", "1d10t" and "i d i o t" all match."""
        passages = pc.split_pattern_regex(texts, _SENTENCE_END)
        tokens = pc.utf8_split_whitespace(passages.flatten())
        if (
            pc.max(pc.utf8_length(tokens.flatten())).as_py() or 0
        ) > MAX_WORD_CHARACTERS:
            chunked = pc.replace_substring_regex(
                passages.flatten(), rf"\S{{{MAX_WORD_CHARACTERS}}}", r"\0 "
            )
            tokens = pc.utf8_split_whitespace(chunked)
        passage_of_token = pc.list_parent_indices(tokens).to_numpy()
        text_of_token = pc.list_parent_indices(passages).to_numpy()[passage_of_token]
        raw_tokens = tokens.flatten().dictionary_encode()
        terms = list(map(_normalize_token, raw_tokens.dictionary.to_pylist()))
        term_ids = np.array(raw_tokens.indices)
        _merge_spelt_out_words(terms, term_ids, text_of_token)
        if split_pairs:
            _merge_split_words(terms, term_ids, passage_of_token, split_pairs)
        words = pa.array(terms, pa.string()).dictionary_encode()

        position_in_passage = (
            np.arange(len(passage_of_token))
            - tokens.offsets.to_numpy()[passage_of_token]
        )
        is_sentence_start = position_in_passage % MAX_SENTENCE_WORDS == 0
        packed_keys = np.sort(
            (np.cumsum(is_sentence_start) - 1) << 32
            | words.indices.to_numpy()[term_ids]
        )
        packed_keys = packed_keys[find_run_starts(packed_keys)]
        word_of_token = packed_keys.astype(np.int32)
        sentence_of_token = (packed_keys >> 32).astype(np.int32)
        return cls(
            words.dictionary,
            word_of_token,
            sentence_of_token,
            text_of_token[is_sentence_start],
        )

    @classmethod
    def of_many(cls, texts: pa.Array) -> Sentences:
        """Tokenize texts like ``of``, but one slice at a time to reduce peak memory usage."""
        words = []
        word_of_token = []
        sentence_of_token = []
        text_of_sentence = []
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        ):
            sentences = cls.of(texts[batch_slice])
            word_of_token.append(sentences.word_of_token + sum(map(len, words)))
            sentence_of_token.append(
                sentences.sentence_of_token + sum(map(len, text_of_sentence))
            )
            text_of_sentence.append(sentences.text_of_sentence + batch_slice.start)
            words.append(sentences.words)
        merged = pa.concat_arrays(words).dictionary_encode()
        remapped_ids = merged.indices.to_numpy()[np.concatenate(word_of_token)]
        return cls(
            merged.dictionary,
            remapped_ids,
            np.concatenate(sentence_of_token),
            np.concatenate(text_of_sentence),
        )

    def __len__(self) -> int:
        return len(self.text_of_sentence)

    def starts(self) -> np.ndarray:
        """Return the index of the first token in each sentence."""
        return find_run_starts(self.sentence_of_token)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words in each sentence."""
        return np.bincount(
            self.sentence_of_token, word_values[self.word_of_token], len(self)
        )


def _normalize_token(token: str) -> str:
    stripped = token.lower().strip(punctuation)
    if stripped.isalpha():
        return stripped
    return _NOT_LETTER.sub("", stripped) and _NOT_LETTER.sub(
        "", stripped.translate(_LEETSPEAK_TABLE)
    )


def _merge_split_words(
    terms: list[str],
    term_ids: np.ndarray,
    passage_of_token: np.ndarray,
    split_pairs: SplitWordPairs,
) -> None:
    """Merge each ``split_pairs`` match within a passage into one word followed by an empty token, in place."""
    term_array = pa.array(terms, pa.string())
    is_prefix, is_suffix = (
        np.array(pc.is_in(term_array, pa.array(fragments)))[term_ids]
        for fragments in zip(*split_pairs)
    )
    for index in np.flatnonzero(
        is_prefix[:-1] & is_suffix[1:] & (passage_of_token[:-1] == passage_of_token[1:])
    ):
        if (
            pair := (terms[term_ids[index]], terms[term_ids[index + 1]])
        ) in split_pairs:
            term_ids[index : index + 2] = len(terms), len(terms) + 1
            terms += ["".join(pair), ""]


def _merge_spelt_out_words(
    terms: list[str], term_ids: np.ndarray, text_of_token: np.ndarray
) -> None:
    """Merge runs of single-letter tokens within a text into one word followed by empty tokens, in place."""
    is_single_letter = (np.fromiter(map(len, terms), int, len(terms)) == 1)[term_ids]
    merges_with_next = (
        is_single_letter[:-1]
        & is_single_letter[1:]
        & (text_of_token[:-1] == text_of_token[1:])
    )
    runs = np.flatnonzero(
        np.diff(merges_with_next, prepend=False, append=False)
    ).reshape(-1, 2) + [0, 1]
    empty_term_id = len(terms)
    terms.append("")
    for start, stop in runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELT_OUT_LETTERS].tolist():
        for chunk_start in range(start, stop, MAX_WORD_CHARACTERS):
            letter_ids = term_ids[
                chunk_start : min(chunk_start + MAX_WORD_CHARACTERS, stop)
            ]
            terms.append("".join([terms[letter_id] for letter_id in letter_ids]))
            letter_ids[0], letter_ids[1:] = len(terms) - 1, empty_term_id
