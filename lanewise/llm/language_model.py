"""A conditional random field that labels each word of a text with its language."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from lanewise.llm.crf import Posterior, potentials
from lanewise.llm.texts import (
    Words,
    flatten_code_points,
    make_translation_table,
    split_words,
)

WORD_TRANSLATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)

HASH_BITS = 17
MAX_NGRAM_SIZE = 4
PURITY_BINS = 4

# Maximum words per chain at inference time. The influence of context decays over a much shorter distance.
MAX_CHAIN_WORDS = 512

# Training sizes in words: mean run between language switches, chain length and mini-batch size.
RUN_WORDS = 24
TRAINING_CHAIN_WORDS = 64
STEP_WORDS = 4096
LEARNING_RATE, EPOCHS, LEAST_STEPS = 0.1, 2, 30
TRANSITION_RATE = 0.3


def split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping digits, punctuation and symbols."""
    words = split_words(texts, WORD_TRANSLATION_TABLE)
    letters_only = pc.replace_substring_regex(
        words.vocabulary.cast(pa.large_string()), r"[^\pL\pM]+", ""
    )
    has_letter = pc.match_substring_regex(letters_only, r"\pL").to_numpy(
        zero_copy_only=False
    )
    keep_mask = has_letter[words.codes]
    new_codes = lengths_to_offsets(has_letter)
    vocabulary = pc.utf8_lower(letters_only.filter(has_letter))
    return Words(
        vocabulary,
        new_codes[words.codes[keep_mask]],
        lengths_to_offsets(keep_mask)[words.offsets],
    )


def _spelling_features(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return `(word indices, feature ids)` array pairs for the hashed n-grams, prefixes and suffixes of each size."""
    code_points, offsets = flatten_code_points(vocabulary)
    char_to_word = parent_indices(offsets).astype(np.int32)
    word_lengths = np.diff(offsets)
    hashes, features = np.ones(len(code_points) + 1, dtype=np.uint64), []
    for size in range(1, MAX_NGRAM_SIZE + 1):
        hashes = extend_hash(hashes[:-1], code_points[size - 1 :])
        within_word = char_to_word[: len(hashes)] == char_to_word[size - 1 :]
        long_enough = np.flatnonzero(word_lengths >= size)
        features += [
            (char_to_word[: len(hashes)][within_word], hashes[within_word]),
            (
                long_enough,
                extend_hash(hashes[offsets[long_enough]], np.array([ord("^")])),
            ),
            (
                long_enough,
                extend_hash(
                    hashes[offsets[long_enough + 1] - size], np.array([ord("$")])
                ),
            ),
        ]
    return [
        (word_idx, (ngram_hashes >> (64 - HASH_BITS)).astype(np.int32))
        for word_idx, ngram_hashes in features
    ]


def _sum_rows_by_group(
    groups: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, num_groups) for column in rows.T], axis=1
    )


def _simulate_code_switching(
    offsets: np.ndarray, text_idx: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the word positions of the selected texts, shuffled in short runs so that languages alternate."""
    positions = concat_ranges(offsets[text_idx], np.diff(offsets)[text_idx])
    run_ids = np.cumsum(rng.random(len(positions)) < 1 / RUN_WORDS)
    return positions[
        np.argsort(rng.permutation(len(positions) + 1)[run_ids], kind="stable")
    ]


class LanguageModel:
    """CRF weights for affix, n-gram and lexicon features, and for the transitions between languages."""

    def __init__(self, texts: Sequence[str], labels: Sequence[str], seed: int = 0):
        """Train on monolingual texts. An empty training set gives a model with no languages."""
        self.languages = sorted(set(labels))
        num_languages = len(self.languages)
        self.weights = np.zeros(
            ((1 << HASH_BITS) + PURITY_BINS * num_languages + 1, num_languages),
            dtype=np.float32,
        )
        self.transitions = np.zeros((num_languages, num_languages))
        if not num_languages:
            return

        label_ids = np.array([self.languages.index(label) for label in labels])
        order = np.argsort(label_ids, kind="stable")
        words = split_alphabetic_words(pa.array(texts).take(order))
        label_ids = label_ids[order]
        word_labels = label_ids[parent_indices(words.offsets)]
        # Fit the lexicon and the weights on disjoint texts, or the weights would overfit to full lexicon coverage.
        is_lexicon_text = (
            np.arange(len(label_ids)) - np.searchsorted(label_ids, label_ids)
        ) % 2 == 1
        is_lexicon_word = is_lexicon_text[parent_indices(words.offsets)]
        self._learn_lexicon(
            words.vocabulary.take(words.codes[is_lexicon_word]),
            word_labels[is_lexicon_word],
        )
        self._learn_weights(
            words,
            word_labels,
            np.flatnonzero(~is_lexicon_text),
            np.random.default_rng(seed),
        )

    def _learn_lexicon(self, words: pa.Array, labels: np.ndarray) -> None:
        """Assign each word one feature that encodes its dominant language and how exclusive it is to that language."""
        encoded = words.dictionary_encode()
        frequencies = np.zeros(
            (len(encoded.dictionary), len(self.languages)), dtype=np.float32
        )
        np.add.at(
            frequencies,
            (encoded.indices.to_numpy(), labels),
            1 / np.bincount(labels)[labels],
        )
        bin_ids = (
            np.ceil(
                PURITY_BINS * (frequencies.max(axis=1) / frequencies.sum(axis=1)) ** 2
            ).astype(int)
            - 1
        )
        self._lexicon = encoded.dictionary
        feature_ids = (
            (1 << HASH_BITS) + PURITY_BINS * frequencies.argmax(axis=1) + bin_ids
        )
        self._lexicon_features = np.append(feature_ids, len(self.weights) - 1)

    def _features(self, vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        lexicon_idx = pc.index_in(vocabulary, self._lexicon).fill_null(-1).to_numpy()
        return [
            *_spelling_features(vocabulary),
            (np.arange(len(vocabulary)), self._lexicon_features[lexicon_idx]),
        ]

    def _factors(
        self, features: list[tuple[np.ndarray, np.ndarray]], vocab_size: int
    ) -> np.ndarray:
        scores = sum(
            _sum_rows_by_group(
                word_idx, self.weights.take(feature_ids, axis=0), vocab_size
            )
            for word_idx, feature_ids in features
        )
        return potentials(scores.astype(np.float32))

    def _learn_weights(
        self,
        words: Words,
        labels: np.ndarray,
        texts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Maximize the conditional likelihood of code-switched text with AdaGrad."""
        weight_sum_sq = np.ones_like(self.weights)
        transition_sum_sq = np.ones_like(self.transitions)
        steps_per_epoch = 1 + np.diff(words.offsets)[texts].sum() // STEP_WORDS
        for _ in range(max(EPOCHS, LEAST_STEPS // steps_per_epoch)):
            for positions in np.array_split(
                _simulate_code_switching(words.offsets, texts, rng), steps_per_epoch
            ):
                unique_codes, codes = np.unique(
                    words.codes[positions], return_inverse=True
                )
                vocabulary = words.vocabulary.take(unique_codes)
                feature_ids, weight_grad, transition_grad = self._gradient(
                    vocabulary, codes, labels[positions]
                )
                weight_sum_sq[feature_ids] += weight_grad**2
                transition_sum_sq += transition_grad**2
                self.weights[feature_ids] += (
                    LEARNING_RATE * weight_grad / np.sqrt(weight_sum_sq[feature_ids])
                )
                self.transitions += (
                    TRANSITION_RATE * transition_grad / np.sqrt(transition_sum_sq)
                )

    def _gradient(
        self, vocabulary: pa.Array, codes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active feature ids and the weight and transition gradients (observed minus expected counts)."""
        features = self._features(vocabulary)
        chain_offsets = np.append(
            np.arange(0, len(codes), TRAINING_CHAIN_WORDS), len(codes)
        )
        posterior = Posterior(
            self._factors(features, len(vocabulary))[codes],
            chain_offsets,
            self.transitions,
        )
        one_hot = np.eye(len(self.languages))[labels]
        residuals = _sum_rows_by_group(
            codes, one_hot - posterior.labels(), len(vocabulary)
        )
        word_idx, feature_ids = (np.concatenate(arrays) for arrays in zip(*features))
        active_features = pa.array(feature_ids).dictionary_encode()
        weight_grad = _sum_rows_by_group(
            active_features.indices.to_numpy(),
            residuals[word_idx],
            len(active_features.dictionary),
        )
        next_positions = np.flatnonzero(np.arange(len(codes)) % TRAINING_CHAIN_WORDS)
        transition_grad = (
            one_hot[next_positions - 1].T @ one_hot[next_positions]
            - posterior.transition_counts()
        )
        return active_features.dictionary.to_numpy(), weight_grad, transition_grad

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Return the language probabilities of each word from `split_alphabetic_words`, given its context."""
        factors = self._factors(self._features(words.vocabulary), len(words.vocabulary))
        chains_per_text = -(-np.diff(words.offsets) // MAX_CHAIN_WORDS)
        relative_offsets = MAX_CHAIN_WORDS * concat_ranges(
            np.zeros_like(chains_per_text), chains_per_text
        )
        chain_offsets = np.append(
            np.repeat(words.offsets[:-1], chains_per_text) + relative_offsets,
            len(words.codes),
        )
        return Posterior(
            factors.take(words.codes, axis=0), chain_offsets, self.transitions
        ).labels()
