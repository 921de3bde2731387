"""SentencePiece BPE encoding and decoding, using dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair in it
(Berglund and van der Merwe, 2023). Every prefix of a text therefore has exactly one valid last token. An
Aho-Corasick automaton finds the tokens ending at each position, and the valid one is compatible with the last
token of the preceding prefix. Backtracking through that table yields the ids. Encoding runs in linear time,
and the ids match those of the ``sentencepiece`` library, which is used only for the model file's schema.
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paperlake.llm.batches import slice_by_size, apply_text_udf
from paperlake.runtime import BROADCAST_BYTES, ship_package
from paperlake.sources import files

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_PIECE_TYPE = ModelProto.SentencePiece

# Each distinct word in a slice is encoded once, so large slices save work.
_SLICE_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 1 << 18
_MAX_SHARED_PREFIX = 32
_IDS_PER_SLICE = 1 << 19

# Decoding represents byte pieces as surrogate-escaped bytes and control pieces as a separate lone surrogate.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_ESCAPED_RUN = re.compile("[\udc80-\udcff]+")
_CONTROL = "\ud800"


def encode(
    df: DataFrame,
    model_path: str,
    text_column: str = "text",
    output: str = "ids",
    add_begin: bool = True,
    add_end: bool = True,
) -> DataFrame:
    """Tokenize each row's full text and add or replace the ``output`` column with the token ids.

    Null or empty text yields only the BOS and EOS ids. Out-of-vocabulary characters use byte fallback, and
    special token names are treated as plain text. Ties between merges are broken by taking the leftmost.
    Rows are encoded independently, without a shuffle. Duplicates are preserved and empty input gives empty output.
    """
    model = _read_model(df.sparkSession, model_path)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _load_cached_model(model).encode(texts, add_begin, add_end)

    return apply_text_udf(
        df, text_column, output, encode_texts, pa.list_(pa.int32()), _SLICE_BYTES
    )


def decode(
    df: DataFrame, model_path: str, ids_column: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Decode each row's token ids and add or replace the ``output`` column with the text.

    Null or empty id lists decode to an empty string, and BOS and EOS ids are skipped. Null or out-of-vocabulary
    ids are treated as the unknown token. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _read_model(df.sparkSession, model_path)
    ship_package(df.sparkSession)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in slice_by_size(_list_lengths(ids), _IDS_PER_SLICE):
                yield pa.array(
                    _load_cached_model(model).decode(ids[batch_slice]), pa.string()
                )

    return df.withColumn(output, decode_ids(ids_column))


def round_trip(
    df: DataFrame,
    model_path: str,
    text_column: str = "text",
    output: str = "round_trip",
    packed: bool = False,
) -> DataFrame:
    """Encode and then decode each text in the same Python worker to show how the tokenizer transforms it.

    ``output`` is a struct of the ``ids`` and the ``decoded`` text. If ``packed`` is true, the ids are
    serialized as little-endian 32-bit integers in a binary field instead of a list.
    """
    model = _read_model(df.sparkSession, model_path)
    result_type = pa.struct(
        {"ids": pa.binary() if packed else pa.list_(pa.int32()), "decoded": pa.string()}
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _load_cached_model(model).encode(texts, add_begin=True, add_end=True)
        output_ids = (
            pa.array([row.values.to_numpy().astype("<u4").tobytes() for row in ids])
            if packed
            else ids
        )
        return pa.StructArray.from_arrays(
            [output_ids, pa.array(_load_cached_model(model).decode(ids))],
            fields=list(result_type),
        )

    return apply_text_udf(
        df, text_column, output, encode_and_decode, result_type, _SLICE_BYTES
    )


class PieceModel:
    """A SentencePiece vocabulary with lookup tables for encoding and decoding."""

    def __init__(self, model: bytes) -> None:
        proto = _parse_model(model)
        self._special = proto.trainer_spec
        self._adds_space = proto.normalizer_spec.add_dummy_prefix
        self._pieces = [entry.piece for entry in proto.pieces]
        self._surfaces = np.array(
            [
                _get_surface_form(entry, self._special.unk_surface)
                for entry in proto.pieces
            ],
            object,
        )
        self._is_escaped = np.array(
            [bool(_ESCAPED_BYTE.match(surface)) for surface in self._surfaces]
        )
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        for token_id, entry in enumerate(proto.pieces):
            if entry.type == _PIECE_TYPE.NORMAL:
                self._scores[entry.piece] = entry.score
                self._automaton.add_word(
                    entry.piece.replace(_SPACE, " "), (token_id, len(entry.piece))
                )
            elif entry.type == _PIECE_TYPE.BYTE:
                self._byte_ids[_parse_byte_piece(entry.piece)] = token_id
        self._automaton.make_automaton()
        self._merges_of = lru_cache(None)(self._trace_merges)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, texts: pa.Array, add_begin: bool, add_end: bool) -> pa.ListArray:
        """Encode a batch of texts. Tokens never cross word boundaries, so each distinct word is encoded once."""
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE, " ")
        if self._adds_space:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                normalized,
                pc.binary_replace_slice(normalized, 0, 0, " "),
            )
        words, word_offsets = _split_before_spaces(normalized)
        words = words.dictionary_encode()
        sort_order = pc.sort_indices(words.dictionary).to_numpy()
        ids = pa.array(
            list(self._encode_sorted(words.dictionary.take(sort_order).to_pylist())),
            pa.list_(pa.int32()),
        )
        ids = ids.take(np.argsort(sort_order)[words.indices.to_numpy()])

        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()[word_offsets]
        if add_begin:
            values = np.insert(values, offsets[:-1], self._special.bos_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            values = np.insert(values, offsets[1:], self._special.eos_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        token_ids = ids.flatten().fill_null(-1).to_numpy()
        token_ids = np.where(
            (token_ids >= 0) & (token_ids < len(self._pieces)),
            token_ids,
            self._special.unk_id,
        )
        return [
            self._decode_one(token_ids[start:stop])
            for start, stop in pairwise(np.cumsum([0, *_list_lengths(ids)]))
        ]

    def _decode_one(self, token_ids: np.ndarray) -> str:
        raw_text = "".join(self._surfaces[token_ids].tolist())
        text = raw_text.lstrip(_CONTROL)
        if (
            text
            and self._adds_space
            and self._pieces[token_ids[len(raw_text) - len(text)]].startswith(_SPACE)
        ):
            text = text[1:]
        if self._is_escaped[token_ids].any():
            text = _ESCAPED_RUN.sub(_decode_escaped_bytes, text)
        return text.replace(_CONTROL, "")

    def _encode_sorted(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Yield token ids for sorted words, reusing the table entries for the prefix shared with the previous word.

        ``last_tokens[n]`` is the last token of a word's first ``n`` characters, or None after an unknown character.
        ``match_counts[n]`` counts the automaton matches ending within that prefix, which are skipped on reuse.
        """
        is_compatible = self._compatible
        max_length = max(map(len, words), default=0)
        last_tokens = [None] * (max_length + 1)
        match_counts = [0] * (max_length + 1)
        prev_word = ""
        for word in words:
            prefix_length = min(len(word), len(prev_word), _MAX_SHARED_PREFIX)
            while prefix_length and (
                last_tokens[prefix_length] is None
                or not word.startswith(prev_word[:prefix_length])
            ):
                prefix_length -= 1
            last_tokens[prefix_length + 1 : len(word) + 1] = [None] * (
                len(word) - prefix_length
            )
            match_count = match_counts[prefix_length]
            prev_word = word
            for index, (token_id, length) in islice(
                self._automaton.iter(word), match_count, None
            ):
                end = index + 1
                match_counts[end] = match_count = match_count + 1
                if last_tokens[end] is None and (
                    (prev_id := last_tokens[end - length]) is None
                    or is_compatible(prev_id, token_id)
                ):
                    last_tokens[end] = token_id
            yield self._read_backwards(word, last_tokens)

    def _read_backwards(
        self, word: str, last_tokens: list[int | None]
    ) -> tuple[int, ...]:
        ids, end = [], len(word)
        while end:
            if (token_id := last_tokens[end]) is None:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= len(self._pieces[token_id])
                ids.append(token_id)
        return tuple(ids[::-1])

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE encodes the concatenated text of two tokens as the same two tokens.

        Replay both tokens' merges in score order. The pair is incompatible if, at any step, a merge
        across the token boundary would take priority.
        """
        left_steps = iter(self._merges_of(left_id))
        right_steps = iter(self._merges_of(right_id))
        (left_score, _, left_suffix), (right_score, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_prefix, _ = next(right_steps)
            elif left_score > -math.inf:
                left_score, _, left_suffix = next(left_steps)
            else:
                return True

    def _trace_merges(self, token_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of building a token from characters."""
        return [
            (score, symbols[0], symbols[-1])
            for score, symbols in _merge_steps(self._pieces[token_id], self._scores)
        ]


def _merge_steps(
    piece: str, scores: dict[str, float]
) -> Iterator[tuple[float, list[str]]]:
    """Yield each BPE merge's score and the piece's symbols before that merge. The final step scores ``-inf``."""
    symbols = list(piece)
    while True:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        yield (best_score := max(pair_scores, default=-math.inf)), symbols
        if best_score == -math.inf:
            return
        index = pair_scores.index(best_score)
        symbols = [
            *symbols[:index],
            symbols[index] + symbols[index + 1],
            *symbols[index + 2 :],
        ]


@lru_cache(2)
def _load_cached_model(model: bytes) -> PieceModel:
    """Load the model once per worker, reusing its lookup tables and pair compatibility cache across tasks."""
    return PieceModel(model)


def _read_model(spark: SparkSession, path: str) -> bytes:
    """Read and validate a model from any Spark-supported file system. It is sent to executors with the job."""
    if files.size_in_bytes(spark, path) > BROADCAST_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    model = files.read_bytes(spark, path)
    _check_supported(model)
    return model


def _parse_model(model: bytes) -> ModelProto:
    proto = ModelProto()
    proto.ParseFromString(model)
    return proto


@lru_cache(2)
def _check_supported(model: bytes) -> None:
    """Raise ValueError if this model's token ids could differ from those produced by ``sentencepiece``."""
    proto = _parse_model(model)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    scores = {
        entry.piece: entry.score
        for entry in proto.pieces
        if entry.type == _PIECE_TYPE.NORMAL
    }
    requirements = {
        "be a BPE model with byte fallback": trainer.model_type == TrainerSpec.BPE
        and trainer.byte_fallback,
        "leave texts as they are": not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        ),
        "put spaces before words": not trainer.treat_whitespace_as_suffix
        and all(map(_WORD.fullmatch, scores)),
        "have no user-defined or unused pieces": not any(
            entry.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for entry in proto.pieces
        ),
        "have a piece for each character of a piece": set("".join(scores))
        <= scores.keys(),
        "reach every piece by merging": all(
            list(_merge_steps(piece, scores))[-1][1] == [piece] for piece in scores
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with their leading spaces, and the word offsets of the text boundaries."""
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    content = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
    return words, np.searchsorted(boundaries, text_offsets - text_offsets[0])


def _list_lengths(ids: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _get_surface_form(entry: ModelProto.SentencePiece, unk_surface: str) -> str:
    if entry.type == _PIECE_TYPE.BYTE:
        return bytes([_parse_byte_piece(entry.piece)]).decode(errors="surrogateescape")
    return {_PIECE_TYPE.CONTROL: _CONTROL, _PIECE_TYPE.UNKNOWN: unk_surface}.get(
        entry.type, entry.piece.replace(_SPACE, " ")
    )


def _decode_escaped_bytes(match: re.Match) -> str:
    decoded = match[0].encode(errors="surrogateescape").decode(errors="surrogateescape")
    return _ESCAPED_BYTE.sub("\N{REPLACEMENT CHARACTER}", decoded)
