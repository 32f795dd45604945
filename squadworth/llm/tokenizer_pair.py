"""Encode the same texts with a byte-level tokenizer (A) and a SentencePiece model (B)."""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from squadworth.llm.batches import iter_segments
from squadworth.llm.piece_model import SPACE_MARK

CACHE_BYTES = 2**25
WORDS_PER_CALL = 64
SPACE = ord(" ")
ID_LISTS = pa.list_(pa.int32())
# Bytes that a byte-level vocabulary maps to themselves. All other bytes map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# A plain word is one or more lines, each made of Latin letters and an optional trailing punctuation mark.
PLAIN_LINE = "[A-Za-zÀ-ÖØ-öø-ɏ]+[.,;:!?]?"
PLAIN_WORD = f"^ {PLAIN_LINE}(\n{PLAIN_LINE})*$"
# Matches bytes that span a boundary where the byte-level pre-tokenizer splits a run of plain words.
ACROSS_A_CUT = re.compile(
    rb"([A-Za-z]|(^|[\xc3-\xc9])[\x80-\xbf])[.,;:!? \n]|[.,;:!?][ \n]|\n[A-Za-z\xc3-\xc9]"
)


@dataclass(frozen=True)
class TokenizerPair:
    """Both serialized tokenizers and their mappings from token ID to bytes."""

    byte_level_json: str
    piece_model: bytes
    spellings: tuple[pa.BinaryArray, pa.BinaryArray]


def read_tokenizer_pair(
    byte_level_path: str | Path, piece_model_path: str | Path
) -> TokenizerPair:
    """Read both tokenizers from local files, rejecting any that could merge a word with the following space."""
    byte_level_json = Path(byte_level_path).read_text("utf-8")
    piece_model = Path(piece_model_path).read_bytes()
    config = json.loads(byte_level_json)
    pieces = _piece_token_bytes(SentencePieceProcessor(model_proto=piece_model))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            f"{byte_level_path} must have no normalizer and the byte-level split pattern"
        )
    if config["model"].get("type", "BPE") != "BPE":
        raise ValueError(f"{byte_level_path} must hold a byte-pair model")
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(f"{piece_model_path} must have no piece that spans two words")
    token_bytes = pa.array(
        _byte_level_token_bytes(Tokenizer.from_str(byte_level_json))
    ), pa.array(pieces)
    return TokenizerPair(byte_level_json, piece_model, token_bytes)


class PairEncoder:
    """Encodes batches of texts within one task. A prefix space is added for A; B adds its own.

    Neither tokenizer merges across the boundary before a single space, so texts are split into words there and each
    distinct word is encoded once. The pre-tokenizer regex dominates A's runtime, so plain words are concatenated and
    encoded without it. This gives the same IDs as long as no vocabulary entry spans a pre-tokenizer boundary.
    """

    def __init__(self, pair: TokenizerPair):
        self._spellings = pair.spellings
        self._a = Tokenizer.from_str(pair.byte_level_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._a_of_runs = Tokenizer(self._a.model)
        needs_regex = self._a.model.ignore_merges or any(
            map(ACROSS_A_CUT.search, _to_list(pair.spellings[0]))
        )
        self._a_of_runs.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=needs_regex
        )
        self._b = SentencePieceProcessor(model_proto=pair.piece_model)
        whitespace = np.flatnonzero(
            np.strings.isspace(
                np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
            )
        )
        self._may_end_space = np.isin(
            np.arange(256), [chr(code_point).encode()[-1] for code_point in whitespace]
        )
        self._known = self._encode_words(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the A and B token IDs of each non-null text. Both are empty if either fails to round-trip."""
        prefixed = [
            text and b" " + text for text in texts.cast(pa.binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_starts = np.cumsum([0, *map(len, prefixed)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (
            ~self._may_end_space[data[:-2]]
            & (data[1:-1] == SPACE)
            & (data[2:] != SPACE)
        )
        is_boundary[text_starts] = True
        chunks = [
            self._look_up(words.dictionary).take(words.indices)
            for _, words in iter_segments(data, is_boundary)
        ]
        words = pa.concat_tables(chunks or [self._known[:0]])
        word_offsets = np.searchsorted(np.flatnonzero(is_boundary), text_starts)
        is_exact = (
            np.diff(
                np.searchsorted(np.flatnonzero(pc.invert(words["exact"])), word_offsets)
            )
            == 0
        )
        ids_by_word = (words[side].combine_chunks() for side in "ab")
        ids_by_text = (
            pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
            for ids in ids_by_word
        )
        return [
            pc.if_else(is_exact, ids, pa.scalar([], ID_LISTS)) for ids in ids_by_text
        ]

    def _look_up(self, words: pa.Array) -> pa.Table:
        if self._known.nbytes > CACHE_BYTES:
            # Evict the newer half of the cache, since the earliest words tend to be the most frequent.
            self._known = self._known.take(np.arange(len(self._known) // 2))
        # Arrow builds a hash table of its second argument, and the batch has far fewer words than the cache.
        batch_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_miss = cache_indices < 0
        cache_size = len(self._known)
        self._known = pa.concat_tables(
            [self._known, self._encode_words(words.filter(is_miss))]
        ).combine_chunks()
        return self._known.drop_columns("word").take(
            np.where(is_miss, cache_size + np.cumsum(is_miss) - 1, cache_indices)
        )

    def _encode_words(self, words: pa.Array) -> pa.Table:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        a_ids = pa.concat_arrays(
            [
                self._encode_runs(words.filter(is_plain)),
                self._encode_each(words.filter(~is_plain)),
            ]
        )
        a_ids = a_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        b_ids = pa.array(
            self._b.encode([word[1:] for word in _to_list(words)], num_threads=1),
            ID_LISTS,
        )
        a_is_exact, b_is_exact = (
            pc.equal(
                pc.binary_join(
                    pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)),
                    b"",
                ),
                words,
            )
            for ids, token_bytes in zip((a_ids, b_ids), self._spellings)
        )
        return pa.table(
            {
                "word": words,
                "a": a_ids,
                "b": b_ids,
                "exact": pc.and_(a_is_exact, b_is_exact),
            }
        )

    def _encode_runs(self, plain_words: pa.Array) -> pa.ListArray:
        """Return A's token IDs for each word, relying on only a word's first token starting with a space."""
        ids = []
        for batch in batched(_to_list(plain_words), WORDS_PER_CALL):
            ids += self._a_of_runs.encode("".join(batch), add_special_tokens=False).ids
        ids = pa.array(ids, pa.int32())
        word_starts = np.flatnonzero(pc.starts_with(self._spellings[0], " ").take(ids))
        return pa.ListArray.from_arrays(np.append(word_starts, len(ids)), ids)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [], [[0]]
        for batch in batched(_to_list(words), WORDS_PER_CALL):
            encoding = self._a.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return pa.ListArray.from_arrays(
            np.concatenate(counts).cumsum(), pa.array(ids, pa.int32())
        )


def _to_list(strings: pa.Array) -> list:
    """Convert to a list via NumPy. Much faster than ``to_pylist``, which creates an Arrow scalar per element."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return [
        token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _piece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.vocab_size()))
        )
    ]
