"""A hashed maximum-entropy language model with a class-factored softmax, computed on sparse token batches.

    P(token | history) = P(class | history) * P(unit | class, history) * P(token | unit)

An output unit is a frequent token or a bucket of rare tokens hashed by prefix. Within a unit, token probability is
proportional to smoothed count. Units are sorted by frequency and split into equal-sized classes, so each softmax has
only sqrt(number of units) outputs. Its logits are the log frequencies plus one weight row per history feature.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placecast.llm import ragged
from placecast.llm.text import Words, hash_strings

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Lags of the context tokens in each feature: a bigram, a trigram and two skip-bigrams.
FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))

_BATCH_SIZE = 2048
_PREFIX_LETTERS = 3
# Per-row learning rate: _STEP / (_PRIOR_USES + previous usage count + _DAMPING * usage count in the batch).
_STEP, _PRIOR_USES, _DAMPING = 12.0, 96.0, 8.0


def tokens_of(texts: pa.Array) -> Words:
    """Tokenize each text into ASCII-lowercased words followed by ``END_TOKEN``."""
    words = Words.of(pc.ascii_lower(texts))
    vocab = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END_TOKEN])])
    token_ids = np.insert(words.ids, words.bounds[1:], len(words.distinct))
    return Words(vocab, token_ids, words.bounds + np.arange(len(words.bounds)))


def prefix_buckets(tokens: pa.Array, num_buckets: int) -> np.ndarray:
    """Bucket each token by the hash of its prefix, a rough proxy for its language and word type."""
    prefixes = pc.utf8_slice_codeunits(tokens, 0, _PREFIX_LETTERS).dictionary_encode()
    return (hash_strings(prefixes.dictionary) % num_buckets).astype(np.int32)[
        prefixes.indices.to_numpy()
    ]


def history_features(tokens: Words) -> np.ndarray:
    """Return feature hashes with a row per ``FEATURE_LAGS`` entry and a column per token. Context never spans texts."""
    hashes = tokens.hashes()
    positions = ragged.concat_ranges(np.zeros_like(tokens.counts), tokens.counts)
    features = np.empty((len(FEATURE_LAGS), len(hashes)), np.uint32)
    for feature_index, lags in enumerate(FEATURE_LAGS):
        context_hashes = np.zeros_like(hashes)
        for lag in lags:
            context_hashes = ragged.mix64(
                context_hashes + np.roll(hashes, lag) * (positions >= lag),
                seed=feature_index + 1,
            )
        features[feature_index] = context_hashes >> 32
    return features


@dataclass(frozen=True)
class MaxEntWeights:
    """The hashed weight ``table`` and its per-row usage counts from training.

    ``unit_mass`` is a square matrix of smoothed unit counts with one row per class. A unit's id is its row-major
    index in that matrix.
    """

    unit_mass: np.ndarray
    table: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, unit_mass: np.ndarray, hash_bits: int) -> "MaxEntWeights":
        """Create all-zero weights, which predict each unit from its frequency alone."""
        num_rows = 1 << hash_bits
        return cls(
            unit_mass,
            np.zeros((num_rows, len(unit_mass)), np.float32),
            np.zeros(num_rows, np.float32),
        )

    def log10_probabilities(
        self, features: np.ndarray, units: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each unit given its history features."""
        log_probs = np.zeros(len(units))
        for start in range(0, len(units), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            for rows, priors, targets in self._softmaxes(
                features[:, batch], units[batch]
            ):
                exp_logits = self._odds(rows, priors)
                log_probs[batch] += np.log10(
                    exp_logits[np.arange(len(targets)), targets]
                    / np.einsum("ij->i", exp_logits)
                )
        return log_probs

    def descend(
        self, features: np.ndarray, units: np.ndarray, order: np.ndarray
    ) -> None:
        """Run mini-batch SGD over the tokens in ``order``, updating the weights in place.

        Each row's learning rate decays with use, so frequent features converge and rare ones do not overfit.
        """
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            for rows, priors, targets in self._softmaxes(
                features.take(batch, axis=1), units[batch]
            ):
                gradient = self._odds(rows, priors)
                gradient *= -1 / np.einsum("ij->i", gradient)[:, None]
                gradient[np.arange(len(targets)), targets] += 1

                previous_usage = self.uses[rows]
                np.add.at(self.uses, rows.reshape(-1), np.float32(1))
                learning_rates = _STEP / (
                    _PRIOR_USES
                    + previous_usage
                    + _DAMPING * (self.uses[rows] - previous_usage)
                )
                for feature_rows, learning_rate in zip(
                    rows, learning_rates, strict=True
                ):
                    self._add_to_rows(
                        feature_rows, np.einsum("ij,i->ij", gradient, learning_rate)
                    )

    def _add_to_rows(self, rows: np.ndarray, deltas: np.ndarray) -> None:
        """Scatter-add like ``np.add.at(table, rows, deltas)``, avoiding most of its slow per-element updates.

        A whole-row write keeps only the last delta for a duplicate index, so only earlier ones need ``np.add.at``.
        """
        positions = np.arange(len(rows), dtype=np.int16)
        last_position = np.empty(len(self.table), np.int16)
        last_position.put(rows, positions)
        duplicate_positions = np.flatnonzero(last_position.take(rows) != positions)
        row_view = self.table.view(f"V{self.table.strides[0]}")
        row_view.put(
            rows, (self.table.take(rows, axis=0) + deltas).view(row_view.dtype)
        )

        # View each pair of weights as one complex number to halve the element count.
        complex_view = self.table.view(np.complex64)
        flat_indices = rows[duplicate_positions, None] * complex_view.shape[
            1
        ] + np.arange(complex_view.shape[1])
        np.add.at(
            complex_view.reshape(-1),
            flat_indices.reshape(-1),
            deltas.take(duplicate_positions, axis=0).view(np.complex64).reshape(-1),
        )

    def _softmaxes(
        self, features: np.ndarray, units: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the table row indices, prior masses and targets for the class and within-class softmaxes."""
        class_ids, member_ids = np.divmod(units, len(self.unit_mass))
        mass = self.unit_mass.astype(np.float32)
        hashes = features.astype(np.int64)
        mask = len(self.table) - 1
        return [
            (hashes & mask, mass.sum(axis=1), class_ids),
            ((hashes + class_ids + 1) & mask, mass[class_ids], member_ids),
        ]

    def _odds(self, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
        scores = self.table.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            scores += self.table.take(feature_rows, axis=0)
        np.exp(scores, out=scores)
        scores *= priors
        return scores
