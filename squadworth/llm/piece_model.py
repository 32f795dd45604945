"""Read SentencePiece BPE model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
TRIM_SPACES = 4
ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Piece(NamedTuple):
    """A vocabulary entry. Merges that produce higher-scoring pieces are applied first."""

    text: str
    score: float
    kind: int

    @property
    def byte(self) -> int:
        """The value of a byte piece, whose text has the form ``<0x41>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: pieces indexed by id, whether to prepend a space, and the text shown for unknown ids."""

    pieces: tuple[Piece, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " \N{DOUBLE QUESTION MARK} "


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a local ``.model`` file, raising ``ValueError`` if it uses settings the encoder doesn't support."""
    fields = list(_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (TRAINER, NORMALIZER)
    )
    pieces = tuple(
        _parse_piece(dict(_fields(message)))
        for field_number, message in fields
        if field_number == PIECES
    )
    piece_texts = {piece.text for piece in pieces if piece.kind == NORMAL}
    requirements = {
        "the BPE type": trainer.get(MODEL_TYPE) == BPE,
        "byte fallback": trainer.get(BYTE_FALLBACK),
        "identity normalization": not normalizer.get(CHARACTER_MAP)
        and not normalizer.get(TRIM_SPACES, True),
        "space marks before words": normalizer.get(ESCAPE_SPACES, True)
        and not trainer.get(SPACE_AS_SUFFIX),
        "no user-defined or unused pieces": all(
            piece.kind in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
        ),
        "a piece for each character of its pieces": piece_texts.issuperset(
            "".join(piece_texts)
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} must have {', '.join(unmet)}")
    unknown_surface = trainer.get(
        UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
    ).decode()
    return PieceModel(pieces, bool(normalizer.get(DUMMY_PREFIX, True)), unknown_surface)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    fixed_lengths, pos = {1: 8, 5: 4}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                (fixed_lengths[wire_type], pos)
                if wire_type in fixed_lengths
                else _read_varint(message, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
