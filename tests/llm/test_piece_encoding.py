import hashlib
import struct
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paperlake.llm import queries
from paperlake.llm.corpus import get_tokenizer_path
from paperlake.llm.piece_encoding import PieceModel, decode, encode
from tests.comparison import values
from tests.llm.helpers import make_df, get_executed_plan, read_table_rows


@cache
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(), add_bos=True, add_eos=True
    )


@cache
def model():
    return PieceModel(library().serialized_model_proto())


PIECES = st.integers(0, 31_999).map(lambda token_id: library().id_to_piece(token_id))
REPEATED_STRINGS = st.builds(
    str.__mul__,
    st.sampled_from([" ", "▁", "=", "a", "ab", ".", "\n", "\0"]),
    st.integers(0, 70),
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(max_size=8) | PIECES | REPEATED_STRINGS, max_size=8))
def test_encode_matches_sentencepiece(parts):
    texts = ["", *parts, *accumulate(parts)]
    assert model().encode(pa.array(texts), True, True).to_pylist() == [
        library().encode(text) for text in texts
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.integers(0, 270)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705]),
        max_size=10,
    )
)
def test_decode_matches_sentencepiece(ids):
    assert model().decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library().decode(ids) or ""
    ]


def test_query_matches_sentencepiece(spark, export_dir):
    expected = []
    for row in read_table_rows(export_dir, "documents"):
        ids = library().encode(row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), library().decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = queries.piece_round_trip(spark, export_dir)
    assert values(
        result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sorted(expected)


def test_edge_case_rows_round_trip_without_shuffle(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "<s> 😀\t\r\n\U0010ffff",
        "ab" * 100_000,
        " " * 50_000,
    ]
    docs_df = make_df(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'x' ids", "1 decoded"
    )
    result_df = decode(encode(docs_df, get_tokenizer_path()), get_tokenizer_path())
    assert result_df.columns == docs_df.columns and "Exchange" not in get_executed_plan(
        result_df
    )
    assert values(result_df, "decoded", "ids") == sorted(
        (text or "", library().encode(text or "")) for text in texts
    )
    assert encode(docs_df.limit(0), get_tokenizer_path()).collect() == []


def test_replaces_invalid_bytes_and_ids_with_placeholders(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    encoded_df = encode(
        invalid_utf8_df, get_tokenizer_path(), add_begin=False, add_end=False
    )
    assert values(encoded_df, "ids") == [library().encode("a�")[1:-1]]
    ids_df = make_df(
        spark, [(None,), ([],), ([None],), ([-1, 32_000],)], "ids array<int>"
    )
    assert values(decode(ids_df, get_tokenizer_path()), "decoded") == [
        "",
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_rejects_non_bpe_model(spark, tmp_path):
    model_proto = ModelProto.FromString(library().serialized_model_proto())
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        encode(make_df(spark, []), str(tmp_path / "unigram.model"))
