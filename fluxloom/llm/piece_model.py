"""Parser for the vocabulary and settings in a SentencePiece model file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Enum values for the piece types and the BPE model type, from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2

# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf wire types: byte sizes of the fixed-width types, then varint and length-delimited.
_FIXED_WIRE_SIZES = {1: 8, 5: 4}
_VARINT, _SIZED = 0, 2


class Piece(NamedTuple):
    """A vocabulary entry. Merges with a higher score are applied first."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """Pieces indexed by id, whether to prepend a space, and the unknown token's decoded text."""

    pieces: list[Piece]
    dummy_prefix: bool
    unknown_surface: str


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no normalisation; raise ValueError for any other."""
    fields = list(_fields(content))
    sections = dict(fields)
    trainer, normaliser, denormaliser = (
        dict(_fields(sections.get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP),
        "removes extra spaces": normaliser.get(_SQUEEZE_SPACES, True),
        "leaves spaces unescaped": not normaliser.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
        & {p.kind for p in pieces},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"this model cannot be encoded exactly: it {', '.join(reasons)}"
        )
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(
        pieces, bool(normaliser.get(_DUMMY_PREFIX, True)), unknown_surface
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            if wire_type == _SIZED:
                size, position = _read_varint(message, position)
            else:
                size = _FIXED_WIRE_SIZES[wire_type]
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
