"""SentencePiece encoding and decoding, with the same results as the sentencepiece library.

A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the BPE encoding of its
own text. Every prefix therefore has exactly one possible last piece: of the pieces that end there, the one that is
compatible with the last piece of the preceding prefix. The encoder fills a dynamic programming table of these from
left to right, then backtracks to recover the token ids, in time linear in the text length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    isnull,
    lit,
)

from squadworth.llm.batches import limit_batch_size, iter_segments
from squadworth.llm.expressions import named, sanitize_text
from squadworth.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    Piece,
    PieceModel,
)

CACHE_ENTRIES = 2**17
CACHED_PAIRS = 2**19
MAX_CACHED_SEGMENT_LENGTH = 64
NO_MERGE = -math.inf

# Sentinel bytes that never occur in UTF-8. The decoder uses them for any such byte, a space marker and a control piece.
INVALID, MARK, BREAK = b"\xfd", b"\xfe", b"\xff"


def encode_texts(
    documents: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids, without truncation or BOS/EOS tokens. Null or empty text produces an empty array.

    Rows are encoded independently and none are dropped, so empty input gives empty output. An existing
    ``output_column`` is overwritten.
    """

    @arrow_udf("array<int>")
    @limit_batch_size(documents.sparkSession)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Encoder(model)) as encoder:
            yield from map(encoder.encode, batches)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it when a downstream Python UDF reads the ids.
    return documents.withColumn(
        output_column, encode.asNondeterministic()(sanitize_text(text_column))
    )


def decode_ids(
    documents: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array. A null or empty array decodes to an empty string.

    Control ids produce no output, null or out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes
    decode to U+FFFD. Rows are decoded independently and none are dropped, so empty input gives empty output. An
    existing ``output_column`` is overwritten.
    """

    @arrow_udf("string")
    @limit_batch_size(documents.sparkSession)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    return documents.withColumn(
        output_column, decode(coalesce(named(ids_column), array()))
    )


def round_trip(
    documents: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` (see ``encode_texts``), the ``decoded`` text, and whether it matches the input (``lossless``).

    Both steps run in one Python worker, which returns the decoded text only when it differs from the input.
    """

    @arrow_udf("token_ids array<int>, altered string")
    @limit_batch_size(documents.sparkSession)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        with closing(Encoder(model)) as encoder:
            for texts in batches:
                ids = encoder.encode(texts)
                decoded = decoder.decode(ids)
                altered = pc.if_else(pc.equal(decoded, texts), None, decoded)
                yield pa.StructArray.from_arrays(
                    [ids, altered], ["token_ids", "altered"]
                )

    text = sanitize_text(text_column)
    encoded = encode.asNondeterministic()(text)
    return documents.withColumn("token_ids", encoded).withColumns(
        {
            "token_ids": col("token_ids.token_ids"),
            "decoded": coalesce("token_ids.altered", text),
            "lossless": isnull("token_ids.altered")
            & coalesce(is_valid_utf8(named(text_column)), lit(True)),
        }
    )


class Encoder:
    """Encodes batches of texts within one task.

    Texts are first split between any two bytes that are never adjacent in a piece. No merge can cross such a
    boundary, so each distinct segment, usually a word, is encoded once.
    """

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(model.pieces))
        self._prefix = " " * model.dummy_prefix
        self._ids = {
            piece.text.replace(SPACE_MARK, " "): token_id
            for token_id, piece in vocab
            if piece.kind == NORMAL
        }
        self._scores = {
            text: model.pieces[token_id].score for text, token_id in self._ids.items()
        }
        self._byte_ids = {
            piece.byte: token_id for token_id, piece in vocab if piece.kind == BYTE
        }
        # Pair compatibility cache, keyed by right piece, then left. Each automaton match includes its piece's entry.
        self._follows: dict[str, dict[str, bool]] = {text: {} for text in self._ids}
        self._pairs_known = 0
        self._automaton = ahocorasick.Automaton()
        for text, pair_cache in self._follows.items():
            self._automaton.add_word(text, (text, len(text), pair_cache))
        self._automaton.make_automaton()
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for pair in {pair for text in self._ids for pair in pairwise(text.encode())}:
            self._apart[pair] = False
        self._merges_of = lru_cache(CACHE_ENTRIES)(self._own_merges)
        self._short_segment_ids = lru_cache(CACHE_ENTRIES)(self._segment_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts into token ids."""
        utf8_texts = [
            (text and self._prefix + text.replace(SPACE_MARK, " ")).encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        id_chunks = [np.empty(0, np.int32)]
        id_offsets = np.zeros(len(text_offsets), np.int32)
        for boundaries, segments in iter_segments(data, is_boundary):
            ids_per_segment = [
                (
                    self._short_segment_ids(segment)
                    if len(segment) <= MAX_CACHED_SEGMENT_LENGTH
                    else self._segment_ids(segment)
                )
                for segment in segments.dictionary.to_numpy(zero_copy_only=False)
            ]
            ids = pa.array(ids_per_segment, pa.list_(pa.int32())).take(segments.indices)
            id_chunks.append(ids.values.to_numpy())
            id_offsets += ids.offsets.to_numpy().take(
                np.searchsorted(boundaries, text_offsets), mode="clip"
            )
        return pa.ListArray.from_arrays(id_offsets, np.concatenate(id_chunks))

    def close(self) -> None:
        """Free the caches now, since the worker process is reused for other tasks."""
        self._merges_of.cache_clear()
        self._forget_pairs()
        self._short_segment_ids.cache_clear()
        pa.default_memory_pool().release_unused()

    def _segment_ids(self, segment: str) -> tuple[int, ...]:
        # last_piece[k] is the last piece of the prefix ending at character k. It stays empty for out-of-vocabulary
        # characters and for the sentinel entry last_piece[-1], which represents the empty prefix.
        last_piece = [""] * (len(segment) + 1)
        for end, (piece, length, pair_cache) in self._automaton.iter(segment):
            if not last_piece[end]:
                compatible = pair_cache.get(last_piece[end - length])
                if compatible or (
                    compatible is None
                    and self._test_pair(last_piece[end - length], piece)
                ):
                    last_piece[end] = piece
        reversed_ids, end = [], len(segment) - 1
        while end >= 0:
            if piece := last_piece[end]:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(segment[end].encode())
                )
            end -= len(piece) or 1
        return tuple(reversed_ids[::-1])

    def _test_pair(self, left: str, right: str) -> bool:
        if self._pairs_known == CACHED_PAIRS:
            self._forget_pairs()
        self._pairs_known += 1
        compatible = self._follows[right][left] = self._merges_into(left, right)
        return compatible

    def _forget_pairs(self) -> None:
        self._pairs_known = 0
        for pair_cache in self._follows.values():
            pair_cache.clear()

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these two pieces. ``left`` must be empty or reachable by BPE.

        Replays each side's merges, highest score first and leftmost on ties, and fails if a cross-boundary merge wins.
        """
        right_merges = self._merges_of(right)
        is_reachable = right_merges[-1][1] == right
        if not (left and is_reachable):
            return is_reachable
        left_states = iter(self._merges_of(left))
        right_states = iter(right_merges)
        get_score = self._scores.get
        (left_score, _, left_tail), (right_score, right_head, _) = next(
            left_states
        ), next(right_states)
        while (
            cross_score := get_score(left_tail + right_head, NO_MERGE)
        ) <= left_score or cross_score < right_score:
            if right_score > left_score:
                right_score, right_head, _ = next(right_states)
            elif left_score > NO_MERGE:
                left_score, _, left_tail = next(left_states)
            else:
                return True
        return False

    def _own_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's characters and return (next merge score, first part, last part) for each step."""
        parts, states = [*piece], []
        while True:
            scores = [
                self._scores.get(left + right, NO_MERGE)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=NO_MERGE)
            states.append((best_score, parts[0], parts[-1]))
            if best_score == NO_MERGE:
                return states
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class Decoder:
    """Decodes batches of token id lists within one task."""

    def __init__(self, model: PieceModel):
        self._prefix = MARK * model.dummy_prefix
        self._unknown = model.unknown_surface.encode()
        self._surfaces = pa.array(
            [*map(self._surface, model.pieces), self._unknown], pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode a batch of non-null token id lists into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        surfaces_per_row = pa.ListArray.from_arrays(
            pc.subtract(id_lists.offsets, id_lists.offsets[0]), surfaces
        )
        return pa.array(
            map(self._text, pc.binary_join(surfaces_per_row, b"").to_pylist()),
            pa.string(),
        )

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == NORMAL:
            return piece.text.encode().replace(SPACE_MARK.encode(), MARK)
        if piece.kind == BYTE:
            return min(bytes([piece.byte]), INVALID)
        return BREAK if piece.kind == CONTROL else self._unknown

    def _text(self, joined: bytes) -> str:
        runs = (
            joined.lstrip(BREAK)
            .removeprefix(self._prefix)
            .replace(MARK, b" ")
            .split(BREAK)
        )
        return "".join(map(_decode_utf8, runs))


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one U+FFFD per invalid byte, unlike Python's ``errors="replace"``."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            data.decode(errors="surrogateescape"),
        )
