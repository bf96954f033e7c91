"""Parse the vocabulary and normalisation settings from a SentencePiece model file, a single protobuf message."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types, and field numbers of the model, trainer spec and normaliser spec, as defined by the protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    dummy_prefix: bool = True
    squeeze_spaces: bool = False
    unknown_surface: str = " ⁇ "
    begin_piece: str = "<s>"
    end_piece: str = "</s>"

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model. Raise ``ValueError`` for settings that would make our encoding differ from SentencePiece's."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        types = tuple(entry.get(_TYPE, NORMAL) for entry in entries)
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "doesn't mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": not set(types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"This model {' and '.join(reasons)}")
        return cls(
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            types=types,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
            begin_piece=trainer.get(_BEGIN_PIECE, cls.begin_piece.encode()).decode(),
            end_piece=trainer.get(_END_PIECE, cls.end_piece.encode()).decode(),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
