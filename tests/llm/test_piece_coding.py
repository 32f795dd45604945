"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from squadworth.llm import jobs
from squadworth.llm.piece_coding import (
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    round_trip,
)
from squadworth.llm.piece_model import read_piece_model
from tests.compare import collect_sorted_rows
from tests.llm.support import generate_random_words, physical_plan, write_documents

FRAGMENTS = [
    " ",
    "   ",
    " " * 15,
    "\n",
    "\r",
    "\t",
    "▁",
    "a",
    "the",
    "ing",
    "=",
    "----",
    ".",
    "é",
    "😀",
    "<s>",
    "7",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.STANDARD_VOCABULARY))
    )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(jobs.vocabulary())


@pytest.fixture(scope="module")
def decoder():
    return Decoder(jobs.vocabulary())


def compute_expected_digests(processor, doc_id, text):
    token_ids = processor.encode(text or "")
    payloads = ",".join(map(str, token_ids)), processor.decode(token_ids)
    return (
        doc_id,
        len(token_ids),
        *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_sentencepiece_on_arbitrary_texts(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encoder_matches_sentencepiece_on_all_pieces_and_repeated_characters(
    library, encoder
):
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    texts = [left + right for left, right in zip(pieces[::2], pieces[::-2])]
    texts += [
        f"{character * count}{suffix}"
        for character in " -=*a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 2) | st.integers(130, 270) | st.integers(0, 31_999), max_size=12
    )
)
def test_decoder_matches_sentencepiece_on_arbitrary_ids(library, decoder, token_ids):
    assert decoder.decode(
        pa.array([[5], token_ids], pa.list_(pa.int32()))[1:]
    ).to_pylist() == [library.decode(token_ids)]


def test_job_matches_sentencepiece_on_sample_and_edge_case_texts(
    spark, tmp_path, library, sample_documents
):
    texts = [row["text"] for row in sample_documents]
    texts += [
        None,
        "",
        " ",
        "▁a",
        "\0",
        "\U0010ffff",
        "ab" * 20_000,
        " ".join(generate_random_words(900_000, 1, 1000)),
        "end",
    ]
    result_df = jobs.piece_round_trip(
        spark,
        write_documents(tmp_path, [(*row, None, None) for row in enumerate(texts)]),
    )
    assert collect_sorted_rows(result_df) == [
        compute_expected_digests(library, *row) for row in enumerate(texts)
    ]
    plan = physical_plan(result_df)
    assert (
        plan.count("encode(") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )


def test_round_trip_flags_lossy_texts(spark, library):
    texts = [None, "", "a b", "a▁b"]
    documents_df = spark.createDataFrame(
        enumerate(texts), "doc_id long, text string"
    ).selectExpr("*", "'x' AS lossless")
    assert collect_sorted_rows(
        round_trip(documents_df, jobs.vocabulary()),
        "doc_id",
        "token_ids",
        "decoded",
        "lossless",
    ) == [
        (0, [], "", True),
        (1, [], "", True),
        (2, library.encode("a b"), "a b", True),
        (3, library.encode("a b"), "a b", False),
    ]


def test_encode_and_decode_preserve_rows_and_other_columns(spark):
    model = jobs.vocabulary()
    documents_df = spark.createDataFrame(
        [(None, "a", "x"), (None, "a", "x")],
        "doc_id long, text string, token_ids string",
    )
    assert (
        collect_sorted_rows(decode_ids(encode_texts(documents_df, model), model))
        == [(None, "a", [264], "a")] * 2
    )
    assert encode_texts(documents_df.limit(0), model).isEmpty()
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [264, None, -4, 32_000, 99_999])],
        "id int, token_ids array<long>",
    )
    assert collect_sorted_rows(decode_ids(token_ids_df, model), "id", "decoded") == [
        (1, ""),
        (2, "a" + " ⁇ " * 4),
    ]


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="the BPE type, byte fallback"):
        read_piece_model(tmp_path / "empty.model")
