"""Train the toxicity model on a bounded sample of labelled texts.

Every sentence of a clean text is a negative example, but a toxic label only means that some of the text's
sentences are toxic. As in multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002), those
positive instances (*witnesses*) are selected first, and an SVM is then trained on the labelled sentences.
"""

import math
import random
from collections.abc import Iterator
from itertools import chain, compress
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperlake.llm.batches import slice_by_size, expand_ranges, find_run_starts
from paperlake.llm.sentences import SplitWordPairs, Sentences
from paperlake.llm.string_kernel import LandmarkIndex, SparseMatrix, SubsequenceKernel
from paperlake.operators.matrices import row_slices

# Score each text on its top-k sentence margins, so that length alone neither dilutes nor inflates the score.
_POOLED_SENTENCES = 3
_SATURATED_MARGIN = 3.0

# A candidate word must be this many times more likely in toxic texts. Keyness is the log-likelihood ratio.
_CANDIDATE_MIN_RATIO = 4.0
_CANDIDATE_MIN_KEYNESS = 5.0
_HIGH_CONFIDENCE_KEYNESS = 40.0
_RUNNER_UP_SHARE = 0.2

# The bias is fixed at the negative margin, so that neutral words need no weight and cannot offset a toxic word.
_BIAS = -1.0
_PENALTY = 2.0
_OBFUSCATED_PENALTY = 0.6
_MINING_PASSES = 3
_NEGATIVES_PER_PASS = 1500
_NEWTON_STEPS = 12
_FOLDS = 3

# Prior slope and intercept for Platt scaling, and the strength of the regularisation towards them.
_PRIOR_CALIBRATION = np.array([6.0, -5.0])
_PRIOR_STRENGTH = 0.05

# A split toxic word is rejoined only if the probability of that bigram in clean text is below this threshold.
_INNOCENT_HALVES = 1e-9

_TOKENS_PER_SLICE = 20_000
_WORD_CACHE_SIZE = 500_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel:
    """Kernel SVM whose sentence margin is a bias plus the weighted kernel values between words and landmarks."""

    def __init__(
        self,
        landmarks: LandmarkIndex,
        weights: np.ndarray,
        calibration: np.ndarray,
        split_pairs: SplitWordPairs = frozenset(),
    ) -> None:
        self.landmarks = landmarks
        self.weights = weights
        self.calibration = calibration
        self.halves = split_pairs
        self._known_words = pa.array([], pa.string())
        self._known_values = np.zeros(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = Sentences.of(texts, self.halves)
        margins = sentences.totals(self._word_values(sentences.words)) + _BIAS
        slope, intercept = self.calibration
        return _sigmoid(
            slope * _pool_sentence_margins(sentences, margins, len(texts)) + intercept
        )

    def _word_values(self, words: pa.Array) -> np.ndarray:
        """Return each word's margin contribution. Caches the first words seen, which include the common ones."""
        cache_indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy()
        new_words = words.filter(cache_indices < 0)
        values = np.zeros(len(words))
        values[cache_indices >= 0] = self._known_values[
            cache_indices[cache_indices >= 0]
        ]
        values[cache_indices < 0] = self.landmarks.compare(new_words).times(
            self.weights, len(new_words)
        )
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_values = np.r_[self._known_values, values[cache_indices < 0]]
        return values


def fit(
    texts: pa.Array, toxic: np.ndarray, kernel: SubsequenceKernel, landmark_count: int
) -> ToxicityModel:
    """Train the model on all texts and calibrate it on out-of-fold margins."""
    if toxic.all() or not toxic.any():
        odds = (toxic.sum() + 0.5) / ((~toxic).sum() + 0.5)
        return ToxicityModel(
            LandmarkIndex(kernel, []), np.zeros(0), np.array([0.0, math.log(odds)])
        )
    sample = _TrainingSample(texts, toxic)
    full_mask = np.ones(len(texts), bool)
    landmarks = LandmarkIndex(kernel, sample.landmark_words(landmark_count))
    trainer = _SvmTrainer(sample, landmarks)

    folds = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % _FOLDS
    can_hold_out = min(toxic.sum(), (~toxic).sum()) >= _FOLDS**2
    scores = np.zeros(len(texts))
    for fold in range(_FOLDS):
        margins = trainer.margins(
            trainer.train(folds != fold if can_hold_out else full_mask)
        )
        scores[folds == fold] = _pool_sentence_margins(
            sample.sentences, margins, len(texts)
        )[folds == fold]
    weights = trainer.train(full_mask)
    calibration = _fit_platt_scaling(scores, toxic, sample.text_weights)
    return ToxicityModel(
        landmarks,
        weights,
        calibration,
        sample.telling_halves(_find_toxic_landmarks(landmarks, weights)),
    )


class _TrainingSample:
    """Labelled texts split into sentences, with per-class word statistics."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray) -> None:
        self.toxic = toxic
        self.sentences = Sentences.of_many(texts)
        word_ids = self.sentences.word_of_token
        vocab_size = len(self.sentences.words)
        text_ids = self.sentences.text_of_sentence.astype(np.int32)[
            self.sentences.sentence_of_token
        ]
        self.text_weights = _trigram_novelty(word_ids, text_ids, toxic) ** 2
        pairs = np.sort(text_ids * np.int64(vocab_size) + word_ids)
        pairs = pairs[find_run_starts(pairs)]
        self._holders = (pairs // vocab_size).astype(np.int32)
        self._held_words = (pairs % vocab_size).astype(np.int32)
        self._is_word = pc.utf8_length(self.sentences.words).to_numpy() > 0

    def keyness(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood ratio of association with the toxic class in the selected texts."""
        weights = [
            self.text_weights * (text_mask & class_mask)
            for class_mask in (self.toxic, ~self.toxic)
        ]
        counts = [
            np.bincount(self._held_words, weight[self._holders], len(self._is_word))
            for weight in weights
        ]
        priors = np.array([weight.sum() for weight in weights]) / sum(weights).sum()
        epsilon = np.finfo(float).tiny
        expected_counts = [sum(counts) * prior + epsilon for prior in priors]
        ratio = sum(
            count * np.log((count + epsilon) / expected)
            for count, expected in zip(counts, expected_counts)
        )
        return ratio * (
            self._is_word
            & (counts[0] / priors[0] > _CANDIDATE_MIN_RATIO * counts[1] / priors[1])
        )

    def landmark_words(self, count: int) -> list[str]:
        """Select landmarks: mostly high-keyness words, plus the most frequent words for contrast."""
        keyness = self.keyness(np.ones(len(self.toxic), bool))
        toxic_ids = np.argsort(-keyness, kind="stable")[
            : min(count * 3 // 4, np.count_nonzero(keyness))
        ]
        frequent_ids = np.argsort(
            -np.bincount(self._held_words, minlength=len(keyness)), kind="stable"
        )
        landmark_ids = list(
            dict.fromkeys(
                [*toxic_ids, *frequent_ids[self._is_word[frequent_ids]][:count]]
            )
        )[:count]
        return self.sentences.words.take(pa.array(landmark_ids, pa.int64())).to_pylist()

    def telling_halves(self, toxic_words: list[str]) -> SplitWordPairs:
        """Return the two-part splits of ``toxic_words`` that are unlikely to occur by chance in clean text."""
        sentences = self.sentences
        is_clean = ~self.toxic[sentences.text_of_sentence][sentences.sentence_of_token]
        oov_id = len(sentences.words)
        probs = (
            np.bincount(sentences.word_of_token[is_clean], minlength=oov_id + 1) + 0.5
        ) / (is_clean.sum() + 1)
        splits = [
            (word[:pos], word[pos:])
            for word in toxic_words
            for pos in range(1, len(word))
        ]
        word_ids = (
            pc.index_in(pa.array(chain(*splits), pa.string()), sentences.words)
            .fill_null(oov_id)
            .to_numpy()
        )
        return frozenset(
            compress(
                splits, probs[word_ids].reshape(-1, 2).prod(axis=1) < _INNOCENT_HALVES
            )
        )


class _ExampleBatch(NamedTuple):
    """A batch of training examples that share a ``label`` (1 or -1) and a ``penalty`` for margin violations."""

    features: np.ndarray
    label: int
    penalty: float

    def shortfalls(self, coefs: np.ndarray) -> np.ndarray:
        return (
            1 - self.label * (self.features @ coefs.astype(np.float32) + _BIAS)
        ).clip(0)


class _SvmTrainer:
    """Trains the SVM on the sentences of any subset of a sample, computing the kernel only once."""

    def __init__(self, sample: _TrainingSample, landmarks: LandmarkIndex) -> None:
        self._sample = sample
        self._landmarks = landmarks
        self._sentences = sample.sentences
        self._whitening = landmarks.whitening().astype(np.float32)
        self._no_weights = np.zeros(self._whitening.shape[1])
        self._kernel = landmarks.compare(self._sentences.words)
        self._first_cell = np.searchsorted(
            self._kernel.rows, np.arange(len(self._sentences.words) + 1)
        )
        self._first_token = np.r_[
            self._sentences.starts(), len(self._sentences.word_of_token)
        ]
        signatures = self._sentences.totals(
            np.random.default_rng(0).random(len(self._sentences.words))
        )
        self._wording = np.unique(signatures, return_inverse=True)[1]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            self._sentences.totals(
                self._kernel.times(weights, len(self._sentences.words))
            )
            + _BIAS
        )

    def train(self, text_mask: np.ndarray) -> np.ndarray:
        """Train on the selected texts and return the landmark weights.

        Clean sentences are numerous, so each pass adds the hardest ones (hard negative mining). Toxic words
        are also augmented with an inserted letter, which widens the margin around them where clean words allow.
        """
        witness_ids, toxic_word_ids = self._witnesses(text_mask)
        batches = [
            _ExampleBatch(features, 1, _PENALTY)
            for features in self._sentence_features(witness_ids)
        ]
        batches += [
            _ExampleBatch(features, 1, _OBFUSCATED_PENALTY)
            for features in self._disguised_features(toxic_word_ids)
        ]
        coefs = sum(
            (batch.features.mean(axis=0) / len(batches) for batch in batches),
            self._no_weights,
        )

        negative_pool = self._distinct(
            (text_mask & ~self._sample.toxic)[self._sentences.text_of_sentence]
        )
        for _ in range(_MINING_PASSES):
            hardest_first = np.argsort(
                -self.margins(self._whitening @ coefs)[negative_pool], kind="stable"
            )
            strided_sample = hardest_first[
                :: max(len(negative_pool) // (_NEGATIVES_PER_PASS // 4), 1)
            ]
            mined = np.union1d(hardest_first[:_NEGATIVES_PER_PASS], strided_sample)
            batches += [
                _ExampleBatch(features, -1, _PENALTY)
                for features in self._sentence_features(negative_pool[mined])
            ]
            negative_pool, coefs = np.delete(negative_pool, mined), _solve_svm(
                batches, coefs
            )
        return self._whitening @ coefs

    def _witnesses(self, text_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each toxic text's top sentences by keyness, and of their high-confidence toxic words.

        A weak candidate word is excluded when it co-occurs with a strong one, which already explains the label.
        """
        sentences = self._sentences
        keyness = self._sample.keyness(text_mask)[sentences.word_of_token]
        sentence_keyness = np.maximum.reduceat(keyness, self._first_token[:-1])
        text_keyness = np.zeros(len(text_mask))
        np.maximum.at(text_keyness, sentences.text_of_sentence, sentence_keyness)
        in_toxic_text = (text_mask & self._sample.toxic)[sentences.text_of_sentence]
        thresholds = np.minimum(
            text_keyness,
            np.maximum(text_keyness * _RUNNER_UP_SHARE, _CANDIDATE_MIN_KEYNESS),
        )
        witness_ids = self._distinct(
            in_toxic_text & (sentence_keyness >= thresholds[sentences.text_of_sentence])
        )
        _, tokens = self._tokens(witness_ids)
        return (
            witness_ids,
            sentences.word_of_token[
                tokens[
                    keyness[tokens] > min(_HIGH_CONFIDENCE_KEYNESS, keyness.max() / 2)
                ]
            ],
        )

    def _distinct(self, sentence_mask: np.ndarray) -> np.ndarray:
        sentence_ids = np.flatnonzero(sentence_mask)
        return sentence_ids[
            np.unique(self._wording[sentence_ids], return_index=True)[1]
        ]

    def _tokens(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return expand_ranges(
            self._first_token[sentence_ids], np.diff(self._first_token)[sentence_ids]
        )

    def _sentence_features(self, sentence_ids: np.ndarray) -> Iterator[np.ndarray]:
        token_counts = np.diff(self._first_token)
        cell_counts = np.diff(self._first_cell)
        for chunk in slice_by_size(token_counts[sentence_ids], _TOKENS_PER_SLICE):
            rows, tokens = self._tokens(sentence_ids[chunk])
            word_ids = self._sentences.word_of_token[tokens]
            token_indices, cells = expand_ranges(
                self._first_cell[word_ids], cell_counts[word_ids]
            )
            terms = SparseMatrix(
                rows[token_indices],
                self._kernel.columns[cells],
                self._kernel.values[cells],
            )
            yield self._features(terms, len(sentence_ids[chunk]))

    def _disguised_features(self, word_ids: np.ndarray) -> Iterator[np.ndarray]:
        obfuscated = _with_inserted_letter(self._sentences.words.take(word_ids))
        for chunk in row_slices(len(obfuscated), len(self._landmarks)):
            yield self._features(
                self._landmarks.compare(obfuscated[chunk]), len(obfuscated[chunk])
            )

    def _features(self, kernel: SparseMatrix, num_rows: int) -> np.ndarray:
        summed = np.zeros(num_rows * len(self._landmarks), np.float32)
        np.add.at(
            summed, kernel.rows * len(self._landmarks) + kernel.columns, kernel.values
        )
        return summed.reshape(num_rows, len(self._landmarks)) @ self._whitening


def _find_toxic_landmarks(landmarks: LandmarkIndex, weights: np.ndarray) -> list[str]:
    """Return the landmark words that give a sentence a positive (toxic) margin on their own."""
    margins = (
        landmarks.compare(pa.array(landmarks.words, pa.string())).times(
            weights, len(landmarks.words)
        )
        + _BIAS
    )
    return list(compress(landmarks.words, margins > 0))


def _trigram_novelty(
    word_ids: np.ndarray, text_ids: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's trigrams that are new to its class, so duplicates count about once."""
    trigram_hashes = toxic[text_ids].astype(np.uint64)
    for shift in range(3):
        trigram_hashes *= _HASH_MULTIPLIER
        trigram_hashes += np.roll(word_ids, shift).astype(np.uint32)
    order = np.argsort(trigram_hashes)
    trigram_hashes.sort()
    first_text_ids = np.minimum.reduceat(
        text_ids[order], find_run_starts(trigram_hashes)
    )
    novel_counts, total_counts = (
        np.bincount(ids, minlength=len(toxic)) for ids in (first_text_ids, text_ids)
    )
    return (novel_counts + 1) / (total_counts + 1)


def _with_inserted_letter(words: pa.Array) -> pa.Array:
    rng, obfuscated = random.Random(0), []
    for word in words.to_pylist():
        pos = rng.randint(1, len(word))
        obfuscated.append(word[:pos] + rng.choice(ascii_lowercase) + word[pos:])
    return pa.array(obfuscated, pa.string())


def _solve_svm(batches: list[_ExampleBatch], coefs: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss by Newton steps over the support vectors (Keerthi and DeCoste, 2005)."""
    step_sizes = np.r_[0, 0.5 ** np.arange(6)]
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(len(coefs))
        rhs = np.zeros(len(coefs))
        for batch in batches:
            support_vectors = batch.features[batch.shortfalls(coefs) > 0]
            hessian += batch.penalty * (support_vectors.T @ support_vectors)
            rhs += batch.penalty * (batch.label - _BIAS) * support_vectors.sum(axis=0)
        candidates = coefs[:, None] + np.outer(
            np.linalg.solve(hessian, rhs) - coefs, step_sizes
        )
        hinge_losses = (
            batch.penalty * np.square(batch.shortfalls(candidates)).sum(axis=0)
            for batch in batches
        )
        losses = sum(hinge_losses, np.square(candidates).sum(axis=0))
        coefs = candidates[:, losses.argmin()]
        if losses.min() >= 0.995 * losses[0]:
            break
    return coefs


def _pool_sentence_margins(
    sentences: Sentences, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    """Pool each text's top margins: 0 if none exceeds the bias, 1 for a single sentence on the toxic margin."""
    active_ids = np.flatnonzero(margins > _BIAS)
    active_ids = active_ids[
        np.lexsort((-margins[active_ids], sentences.text_of_sentence[active_ids]))
    ]
    text_ids = sentences.text_of_sentence[active_ids]
    is_top_k = (
        np.arange(len(active_ids)) - np.searchsorted(text_ids, text_ids)
        < _POOLED_SENTENCES
    )
    scaled_margins = (
        margins[active_ids[is_top_k]].clip(max=_SATURATED_MARGIN) - _BIAS
    ) / 2
    return np.bincount(text_ids[is_top_k], scaled_margins**2, num_texts) ** 0.25


def _fit_platt_scaling(
    scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic slope and intercept (Platt, 1999), using a Hessian bound so that steps cannot overshoot."""
    inputs = np.c_[scores, np.ones(len(scores))]
    params = _PRIOR_CALIBRATION
    inv_hessian_bound = np.linalg.inv(
        inputs.T * weights @ inputs / 4 + _PRIOR_STRENGTH * np.eye(2)
    )
    for _ in range(2000):
        residuals = weights * (_sigmoid(inputs @ params) - toxic)
        params = params - inv_hessian_bound @ (
            residuals @ inputs + _PRIOR_STRENGTH * (params - _PRIOR_CALIBRATION)
        )
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
