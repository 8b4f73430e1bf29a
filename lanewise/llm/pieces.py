"""SentencePiece encoding and decoding of whole documents. Segmentation is implemented in `viterbi`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lanewise.llm.arrays import lengths_to_offsets, slice_by_weight
from lanewise.llm.columns import TEXT_CHUNK_BYTES, add_arrow_columns, sanitize_text
from lanewise.llm.piece_model import SPACE_SYMBOL, BYTE, PieceModel
from lanewise.llm.texts import (
    WordTokenCache,
    cut_words,
    flatten_bytes,
    flatten_code_points,
    is_continuation,
)
from lanewise.llm.viterbi import Viterbi


class PieceEncoder:
    """Encodes texts as token ids. The `sentencepiece` library is used only for normalization."""

    def __init__(self, model: PieceModel):
        self._unknown = model.unknown
        self._viterbi = Viterbi(model)
        self._memory = WordTokenCache()
        self._normalizer = SentencePieceProcessor(model_proto=model.serialized)
        self._byte_ids = np.array(
            sorted(np.flatnonzero(model.types == BYTE), key=model.surface)
        )

        # A piece cannot span two characters if the byte pair at their boundary occurs in no piece. Treat these
        # positions as word boundaries, which also works for scripts that don't use spaces.
        self._ends_word = np.tile(~is_continuation(np.arange(256)), 256)
        for surface in map(model.surface, model.normal):
            for left, right in zip(surface, surface[1:]):
                self._ends_word[left << 8 | right] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text. Each distinct word is segmented once."""
        normalized = [
            self._normalizer.normalize(text).replace(SPACE_SYMBOL, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalized, pa.string()))
        words = cut_words(
            data,
            offsets,
            self._ends_word[np.roll(data, 1).astype(np.uint16) << 8 | data],
        )
        ids = self._memory.encode(words, self._encode_words)
        return ids if len(self._byte_ids) else self._with_unknowns_joined(ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        ids_per_char = self._viterbi.segment(*flatten_code_points(words))
        is_char_start = ~is_continuation(data)
        ids_per_byte = ids_per_char[np.cumsum(is_char_start) - 1]
        ids = np.where(is_char_start, ids_per_byte, -1)
        if len(self._byte_ids):
            ids = np.where(ids_per_byte == self._unknown, self._byte_ids[data], ids)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0].astype(np.int32)
        )

    def _with_unknowns_joined(self, id_lists: pa.ListArray) -> pa.ListArray:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = (ids != self._unknown) | (np.roll(ids, 1) != self._unknown)
        keep_mask[offsets[offsets < len(ids)]] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask]
        )


class PieceDecoder:
    """Decodes token ids back into texts."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(
            [model.surface(piece_id) for piece_id in range(len(model.texts))],
            pa.large_binary(),
        )
        self._unknown = model.unknown
        self._added = b" " * model.adds_blank

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = []
        for chunk in slice_by_weight(lengths, TEXT_CHUNK_BYTES // 4):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            data, offsets = flatten_bytes(self._surfaces.take(ids))
            text_bytes = np.split(
                data, offsets[lengths_to_offsets(lengths[chunk])[1:-1]]
            )
            texts += [
                text.tobytes().removeprefix(self._added).decode(errors="replace")
                for text in text_bytes
            ]
        return pa.array(texts, pa.string())


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize the full `text` with a unigram or BPE model, adding `ids`, `n_tokens` and `lossless` columns.

    The ids match the `sentencepiece` library's, without BOS or EOS tokens. Null or empty text yields no ids.
    `lossless` indicates whether the text round-trips. It is false if normalization changes the text, the model
    lacks a character, or the text contains U+2581, which SentencePiece cannot distinguish from a space.
    """
    model = PieceModel(model_path)
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)

    def encode(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = encoder.encode(texts)
        return ids, ids.value_lengths(), pc.equal(decoder.decode(ids), texts)

    return add_arrow_columns(
        docs,
        [sanitize_text()],
        encode,
        "ids array<int>, n_tokens long, lossless boolean",
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` array into a `text` column.

    Null arrays and control pieces decode to the empty string. Null and out-of-vocabulary ids are treated
    as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = PieceDecoder(PieceModel(model_path))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return df.withColumn("text", decode("ids"))
