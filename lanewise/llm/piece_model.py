"""Load the vocabulary of a SentencePiece model file as sorted hash keys for substring lookups."""

import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np

from lanewise.llm.arrays import GOLDEN_RATIO_64

# Field numbers and enum values from the model's protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, ADD_DUMMY_PREFIX = 3, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2

SPACE_SYMBOL = "▁"
UNKNOWN_SURFACE = " ⁇ "
FILTER_BITS = 20


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's `(field_number, value)` pairs. SentencePiece does not expose the model type."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def extend_rolling_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one character. The hashes are polynomial, so two of them can be combined."""
    return (hashes + code_points + 1) * GOLDEN_RATIO_64


def _rolling_hash(text: str) -> int:
    hash_value = 0
    for character in text:
        hash_value = (hash_value + ord(character) + 1) * int(GOLDEN_RATIO_64) % 2**64
    return hash_value


class PieceModel:
    """The vocabulary of a unigram or BPE model. Piece texts use regular spaces in place of U+2581."""

    def __init__(self, path: str):
        self.serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(self.serialized))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        self.kind = trainer.get(MODEL_TYPE, UNIGRAM)
        self.adds_blank = bool(normalizer.get(ADD_DUMMY_PREFIX, True))
        self.types = np.array([piece.get(PIECE_TYPE, NORMAL) for piece in pieces])
        if (
            self.kind not in (UNIGRAM, BPE)
            or not np.isin(self.types, (NORMAL, UNKNOWN, CONTROL, BYTE)).all()
        ):
            raise ValueError(
                f"{path} is no unigram or BPE model, or has user-defined or unused pieces"
            )

        self.texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_SYMBOL, " ") for piece in pieces
        ]
        self.scores = np.array(
            [
                struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ]
        )
        self.normal = np.flatnonzero(self.types == NORMAL)
        self.unknown = int(np.flatnonzero(self.types == UNKNOWN)[0])
        self.lengths = np.where(
            self.types == NORMAL, [len(text) for text in self.texts], 1
        )
        self.longest = int(self.lengths.max())
        self.keys = np.array(
            [_rolling_hash(text) for text in self.texts], dtype=np.uint64
        )

        self._by_key = self.normal[np.argsort(self.keys[self.normal])]
        self._sorted_keys = self.keys[self._by_key]
        self._may_be_key = np.zeros(1 << FILTER_BITS, dtype=bool)
        self._may_be_key[self._sorted_keys >> (64 - FILTER_BITS)] = True

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash key, or -1. A bitmap prefilter skips the binary search for most misses."""
        piece_ids = np.full(keys.shape, -1)
        is_candidate = self._may_be_key[(keys >> (64 - FILTER_BITS)).view(np.int64)]
        candidate_keys = keys[is_candidate]
        positions = np.searchsorted(self._sorted_keys[:-1], candidate_keys)
        piece_ids[is_candidate] = np.where(
            self._sorted_keys[positions] == candidate_keys, self._by_key[positions], -1
        )
        return piece_ids

    def surface(self, piece_id: int) -> bytes:
        """Return the surface form of a piece as bytes."""
        if self.types[piece_id] == BYTE:
            return bytes.fromhex(self.texts[piece_id][len("<0x") : -len(">")])
        return {NORMAL: self.texts[piece_id], UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}[
            self.types[piece_id]
        ].encode()
