"""Read a SentencePiece model file: its pieces, scores and normalisation settings."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

#: Kinds of pieces, as numbered in model files.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
SPACE = "▁"


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unigram: bool
    byte_fallback: bool
    dummy_prefix: bool
    remove_extra_blanks: bool
    charsmap: bytes


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, data[at:at + size]
            at += size


def read_piece_model(path: str) -> PieceModel:
    """Parse the model file at ``path``; settings a file leaves out have the format's defaults."""
    pieces, scores, kinds, trainer, normalizer = [], [], [], {}, {}
    with open(path, "rb") as f:
        for number, value in _fields(f.read()):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append(piece.get(1, b"").decode())
                scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
    return PieceModel(pieces, scores, kinds, unigram=trainer.get(3, 1) == 1, byte_fallback=bool(trainer.get(35, 0)),
                      dummy_prefix=bool(normalizer.get(3, 1)), remove_extra_blanks=bool(normalizer.get(4, 1)),
                      charsmap=normalizer.get(2, b""))
