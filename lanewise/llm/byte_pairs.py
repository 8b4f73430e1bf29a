"""Encoding texts with a tokenizer file of the `tokenizers` library."""

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lanewise.llm.arrays import lengths_to_offsets
from lanewise.llm.columns import slice_texts_by_size
from lanewise.llm.texts import WordTokenCache, cut_words, flatten_bytes

# The library needs some hundred bytes of memory per token, so it gets little text at a time.
BYTES_PER_CALL = 1 << 10

PUNCTUATION = ".,;:!?"


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Whether this tokenizer always splits a text at the `_word_ends`, and spells each byte as one character."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    added_text = "".join(token["content"] for token in added)
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (splitter["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added)
        and added_text.isascii()
        and set(added_text).isdisjoint(f" \n{PUNCTUATION}")
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Blanks and line breaks after a visible character, and punctuation after a lower-case ASCII letter.

    Visible here means printable ASCII or one of U+00C0 to U+07FF, none of which is white space.
    """
    before = np.roll(data, 1)
    second_before = np.roll(data, 2)
    after_visible = ((before > 0x20) & (before < 0x7F)) | (
        (second_before >= 0xC3) & (second_before <= 0xDF)
    )
    after_letter = (before >= ord("a")) & (before <= ord("z"))
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in PUNCTUATION.encode()]
    )
    return (after_visible & ((data == ord(" ")) | (data == ord("\n")))) | (
        after_letter & is_punctuation
    )


class TextEncoder:
    """Gives the library's ids for whole texts, without added special tokens, truncation or padding.

    Where the tokenizer works word by word, the library is asked only once for each different word.
    """

    def __init__(self, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = _supports_wordwise_encoding(json.loads(definition))
        self._memory = WordTokenCache()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._token_bytes = np.zeros(self.vocabulary_size, dtype=np.int32)
        for token, number in self._tokenizer.get_vocab().items():
            self._token_bytes[number] = len(token)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids for each text."""
        # A task has one core, and the library would otherwise start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self._word_by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        data, offsets = flatten_bytes(texts)
        return self._memory.encode(
            cut_words(data, offsets, _word_ends(data)), self._encode_words
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Many words go into one call, which halves their cost. The bytes of the tokens show where each word ends."""
        spelled = words.cast(pa.large_string())
        calls = (
            self._ids(spelled[portion].to_pylist())
            for portion in slice_texts_by_size(words, BYTES_PER_CALL)
        )
        ids = np.fromiter(itertools.chain.from_iterable(calls), np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
            ids,
        )
