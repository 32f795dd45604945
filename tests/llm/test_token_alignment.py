"""Test token alignment against a brute-force reference that encodes full texts with both tokenizer libraries."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from squadworth.llm import jobs, tokenizer_pair
from squadworth.llm.token_alignment import (
    align_tokens,
    count_id_pairs,
    assign_token_groups,
    score_links,
)
from squadworth.llm.tokenizer_pair import PairEncoder, read_tokenizer_pair
from tests.compare import collect_sorted_rows
from tests.llm.support import generate_random_words, physical_plan, write_documents

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "a",
    "the",
    "'s",
    "--",
    "à",
    "😀",
    "<s>",
    "12",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    " a",
    "a▁b",
    "\0",
    "<|endoftext|> </s>",
    "😀é",
    "a  b \n c",
    "ab" * 3000,
    "=" * 999,
]


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that maps a text to its (token ID, byte length) pairs for each tokenizer."""
    tokenizer_a = Tokenizer.from_file(str(TOKENIZER_DIR / jobs.BYTE_LEVEL_VOCABULARY))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        str(TOKENIZER_DIR / jobs.STANDARD_VOCABULARY)
    )

    def tokenize(text):
        if not text or "▁" in text:
            return [], []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        pieces = [
            (
                token_id,
                (
                    "x"
                    if tokenizer_b.is_byte(token_id)
                    else tokenizer_b.id_to_piece(token_id).replace("▁", " ")
                ),
            )
            for token_id in tokenizer_b.encode(text)
        ]
        return list(zip(encoding.ids, map(len, encoding.tokens))), [
            (token_id, len(piece.encode())) for token_id, piece in pieces
        ]

    return tokenize


@pytest.fixture(scope="module")
def encoder():
    return PairEncoder(jobs.load_tokenizer_pair())


def compute_reference_groups(*tokenizations):
    end_offsets = [
        list(accumulate(length for _, length in tokens)) for tokens in tokenizations
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = defaultdict(lambda: ([], []))
    for i, tokens in enumerate(tokenizations):
        group_id = 0
        for (token_id, _), end_offset in zip(tokens, end_offsets[i]):
            groups[group_id][i].append(token_id)
            group_id += end_offset in shared_boundaries
    return list(groups.values())


def brute_force_alignment(rows, tokenize):
    groups_by_doc = [compute_reference_groups(*tokenize(text)) for _, text in rows]
    links_by_doc = [Counter() for _ in rows]
    for links, groups in zip(links_by_doc, groups_by_doc):
        for a_ids, b_ids in groups:
            links.update(
                {
                    (a_id, b_id): m * n
                    for a_id, m in Counter(a_ids).items()
                    for b_id, n in Counter(b_ids).items()
                }
            )
    doc_freq = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        )
        sizes = (
            *(sum(len(group[i]) for group in groups) for i in (0, 1)),
            len(groups),
            links.total(),
        )
        best_link_count = sum(
            n for pair, n in links.items() if doc_freq[pair] == max_doc_freq[pair[0]]
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        yield doc_id, *sizes, best_link_count, sum(
            n * doc_freq[pair] for pair, n in links.items()
        ), digest


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokens_of, encoder, texts):
    actual_ids = zip(
        *(
            encoded.to_pylist()
            for encoded in encoder.encode(pa.array(texts, pa.string()))
        )
    )
    assert list(actual_ids) == [
        tuple([token_id for token_id, _ in tokens] for tokens in tokens_of(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    "size, agreement",
    [(1, 1), (30, 0.5), (20_000, 0.999), (20_000, 0.7), (20_000, 0.001)],
)
def test_run_skipping_finds_all_shared_token_boundaries(size, agreement):
    boundary_types = np.random.default_rng(size).choice(
        3, size, p=[agreement, *[(1 - agreement) / 2] * 2]
    )
    boundary_types[-1] = 0
    end_offsets = [
        np.flatnonzero(boundary_types != excluded_type) + 1 for excluded_type in (1, 2)
    ]
    for group_ids, offsets in zip(assign_token_groups(*end_offsets), end_offsets):
        assert np.array_equal(
            group_ids, np.searchsorted(np.intersect1d(*end_offsets), offsets)
        )


def test_job_matches_brute_force_on_sample_and_edge_case_texts(
    spark, tmp_path, tokens_of, sample_documents
):
    long_text = " ".join(
        word + "understanding" * 9
        for word in generate_random_words(19_000, 1, vocabulary=10)
    )
    rows = list(
        enumerate(
            [
                *(row["text"] for row in sample_documents[:100]),
                *EDGE_CASE_TEXTS,
                long_text,
                "end",
            ]
        )
    )
    rows = [(None, "no id"), rows[0], *rows]
    result_df = jobs.tokenizer_alignment(
        spark, write_documents(tmp_path, [(*row, None, None) for row in rows])
    )
    assert result_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert collect_sorted_rows(result_df) == list(
        brute_force_alignment(rows, tokens_of)
    )


def test_pairs_over_broadcast_limit_fall_back_to_join(
    spark, many_partitions, tokens_of, sample_documents
):
    rows = list(
        enumerate([*(row["text"][:300] for row in sample_documents[:60]), None])
    )
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    documents_df = documents_df.selectExpr(
        "*", "'x' AS links", "'x' AS n_best", "7 AS row"
    )
    aligned_df = align_tokens(documents_df, jobs.load_tokenizer_pair())
    assert physical_plan(aligned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(aligned_df)
    actual = collect_sorted_rows(
        score_links(aligned_df, broadcast_pairs=50),
        "doc_id",
        "n_links",
        "n_best",
        "count_sum",
        "row",
    )
    assert actual == [
        (row[0], *row[4:7], 7) for row in brute_force_alignment(rows, tokens_of)
    ]


def test_input_without_tokens_returns_zero_counts(spark, tmp_path):
    input_dir = write_documents(
        tmp_path, [(1, None, None, None), (2, "", None, None), (3, "▁", None, None)]
    )
    assert collect_sorted_rows(jobs.tokenizer_alignment(spark, input_dir)) == [
        (doc_id, *[0] * 6, "") for doc_id in (1, 2, 3)
    ]


def test_full_word_cache_does_not_change_token_ids(tokens_of, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "CACHE_BYTES", 500)
    encoder = PairEncoder(jobs.load_tokenizer_pair())
    for text in (
        " ".join(generate_random_words(40, seed, vocabulary=90)) for seed in range(8)
    ):
        actual_ids = [
            encoded[0].as_py() for encoded in encoder.encode(pa.array([text]))
        ]
        assert actual_ids == [
            [token_id for token_id, _ in tokens] for tokens in tokens_of(text)
        ]


def test_empty_input_returns_no_links(spark):
    aligned_df = align_tokens(
        spark.createDataFrame([], "doc_id long, text string").coalesce(1),
        jobs.load_tokenizer_pair(),
    )
    assert count_id_pairs(aligned_df).isEmpty() and score_links(aligned_df).isEmpty()


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="no normalizer"):
        read_tokenizer_pair(
            TOKENIZER_DIR / "word_bpe_49k.json",
            TOKENIZER_DIR / jobs.STANDARD_VOCABULARY,
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.from_regex(tokenizer_pair.PLAIN_WORD, fullmatch=True), min_size=1, max_size=6
    )
)
def test_plain_words_encode_identically_without_pre_tokenizer_regex(
    encoder, tokens_of, words
):
    text = "".join(words)[1:]
    assert encoder.encode(pa.array([text]))[0].to_pylist() == [
        [token_id for token_id, _ in tokens_of(text)[0]]
    ]


def test_merges_do_not_cross_pre_tokenizer_boundaries(tmp_path):
    vocabulary = [*sorted(ByteLevel.alphabet()), "a."]
    tokenizer = Tokenizer(
        BPE(
            {token: token_id for token_id, token in enumerate(vocabulary)}, [("a", ".")]
        )
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "a.json"))
    pair = read_tokenizer_pair(
        tmp_path / "a.json", TOKENIZER_DIR / jobs.STANDARD_VOCABULARY
    )
    actual_ids, _ = PairEncoder(pair).encode(pa.array(["a."]))
    assert [vocabulary[token_id] for token_id in actual_ids[0].as_py()] == [
        "Ġ",
        "a",
        ".",
    ]
