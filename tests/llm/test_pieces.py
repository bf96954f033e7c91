"""Test encoding and decoding against the sentencepiece library."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plyflow.llm import queries
from plyflow.llm.piece_model import NORMAL, UNKNOWN, PieceModel
from plyflow.llm.pieces import PieceCodec
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_repetitive_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    *" ▁\n\r\t\0�aé🙂",
    "  ",
    " " * 17,
    "<s>",
    "</s>",
    "<0x41>",
    "the",
    "ing",
    "====",
]
TEXT_PART_STRATEGY = (
    st.sampled_from(FRAGMENTS) | st.text(max_size=6) | st.text("aeinrst", max_size=30)
)
TEXTS = st.lists(TEXT_PART_STRATEGY, max_size=12).map("".join)
# Oversample the IDs for BOS, EOS, the two bytes of "é" and a single space.
TOKEN_IDS = (
    st.integers(0, 300)
    | st.integers(0, 31_999)
    | st.sampled_from([1, 2, 198, 172, 28_705])
)
# The normalizer flags add_dummy_prefix and remove_extra_whitespaces, as serialized in a model file.
KEEPS_SPACES = b"\x18\x01\x20\x00"
SQUEEZES_SPACES = b"\x18\x01\x20\x01"
ADDS_NO_SPACE = b"\x18\x00\x20\x00"


def build_model_bytes(normalizer_flags: bytes = KEEPS_SPACES) -> bytes:
    prefix, _, suffix = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.PIECE_MODEL)
        .read_bytes()
        .rpartition(KEEPS_SPACES)
    )
    return prefix + normalizer_flags + suffix


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=build_model_bytes())


@pytest.fixture(
    scope="module",
    params=[KEEPS_SPACES, SQUEEZES_SPACES, ADDS_NO_SPACE],
    ids=["plain", "tight", "bare"],
)
def both(request):
    model_bytes = build_model_bytes(request.param)
    return PieceCodec(PieceModel.parse(model_bytes)), SentencePieceProcessor(
        model_proto=model_bytes
    )


@settings(max_examples=400, deadline=None, database=None)
@given(raw=TEXTS.map(str.encode) | st.binary(max_size=12))
def test_encode_matches_sentencepiece(both, raw):
    codec, reference = both
    assert np.frombuffer(codec.encode(raw), np.int32).tolist() == reference.encode(raw)


@settings(max_examples=300, deadline=None, database=None)
@given(ids=st.lists(TOKEN_IDS, max_size=8))
def test_decode_matches_sentencepiece(both, ids):
    codec, reference = both
    assert codec.decode(pa.array([ids, []], pa.list_(pa.int32()))) == [
        reference.decode(ids),
        "",
    ]


def test_encodes_cross_word_pieces_and_unknown_characters():
    pieces = ("<unk>", "▁", "a", "b", "a▁", "a▁b", "▁b")
    codec = PieceCodec(
        PieceModel(pieces, (0, -9, -9, -9, -1, -2, -3), (UNKNOWN, *[NORMAL] * 6))
    )
    assert [
        pieces[token_id]
        for token_id in np.frombuffer(codec.encode(b"a b b??"), np.int32)
    ] == ["▁", "a▁b", "▁b", "<unk>"]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(b"")


def test_edge_case_rows_round_trip(spark, library):
    rows = [*generate_repetitive_corpus(), (1, "ab" * 100_000), (2, " " * 5000)]
    tokenizer = queries.default_tokenizer(spark)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "decoded"
    )
    result_rows = tokenizer.decode(tokenizer.encode(docs_df, add_begin=True)).collect()
    assert len(result_rows) == len(rows)
    assert all(
        row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        for row in result_rows
    )
    assert all(row.decoded == (row.text or "") for row in result_rows)
    assert_input_columns_preserved(result_rows)


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([None],), ([-1],), ([32_000],)]
    )
    assert collect_sorted_rows(
        queries.default_tokenizer(spark).decode(ids_df), "decoded"
    ) == [("",), (" ⁇ ",), (" ⁇ ",), (" ⁇ ",)]


def test_round_trip_query_matches_sentencepiece_on_sample_data(
    spark, data_root, library
):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_corpus_table(spark, f"{data_root}/sf0.01", "documents"),
        "doc_id",
        "text",
    ):
        ids = library.encode(text or "", add_eos=True)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted_rows(queries.piece_round_trip(spark, f"{data_root}/sf0.01"))
        == expected
    )
