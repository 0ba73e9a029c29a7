"""A second-order factorization machine over the hashed terms of a text."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh32_intdigest

_WORD = re.compile(r"\w+")
# Stemming strips a fixed-length suffix, provided the remaining stem is long enough.
_SUFFIX_LENGTH = 2
_MIN_STEM_LENGTH = 3


def hash_terms(text: str | None) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of a text's lowercased words and their stems.

    In inflected languages, each form of an insult is rare. Stems give the forms a shared feature, which also covers
    forms not seen in training.
    """
    words = set(_WORD.findall((text or "").lower()))
    min_word_length = _MIN_STEM_LENGTH + _SUFFIX_LENGTH
    terms = [
        *words,
        *{
            f"{word[:-_SUFFIX_LENGTH]}-"
            for word in words
            if len(word) >= min_word_length
        },
    ]
    hashes = np.sort(
        np.fromiter(
            map(xxh32_intdigest, map(str.encode, terms)), np.uint32, len(terms)
        ).view(np.int32)
    )
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. Runs whole epochs until at least `passes` epochs and `steps` mini-batches are done."""

    rank: int = 8
    passes: int = 3
    steps: int = 600
    batch_size: int = 64
    weight_rate: float = 1.0
    factor_rate: float = 0.3
    weight_penalty: float = 0.03
    factor_penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global bias, plus a linear weight and latent factor vector per hash in the sorted `terms`.

    A text's logit is the sum of the bias, its term weights and the pairwise dot products of its term factors. The
    interaction sum is divided by the number of terms so that it does not dominate in long texts.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        """Return the predicted probability of label 1."""
        term_ids = find_term_indices(self.terms, hash_terms(text))
        factors = self.factors[term_ids]
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / (2 * max(len(term_ids), 1))
        return float(
            _sigmoid(self.bias[0] + self.weights[term_ids].sum() + interactions)
        )

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a batch's term indices, their counts, and the log loss gradients for the bias, weights and factors.

        Each example is an array of indices into `terms`. The gradients cover only the terms present in the batch.
        """
        sizes = np.array([len(example) for example in examples])
        rows = np.repeat(np.arange(len(examples)), sizes)
        scale = 1 / np.maximum(sizes, 1)
        term_ids, columns, counts = np.unique(
            np.concatenate(examples), return_inverse=True, return_counts=True
        )

        def sum_by_example(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, values[columns], len(examples))

        def sum_by_term(values: np.ndarray) -> np.ndarray:
            return np.bincount(columns, np.repeat(values, sizes), len(term_ids))

        factors = self.factors[term_ids]
        sums = np.array(
            [sum_by_example(column) for column in factors.T.astype(float, order="C")]
        )
        interactions = (
            (
                np.square(sums).sum(axis=0)
                - sum_by_example(np.square(factors).sum(axis=1))
            )
            * scale
            / 2
        )
        errors = (
            _sigmoid(self.bias + sum_by_example(self.weights[term_ids]) + interactions)
            - labels
        )
        grad = np.column_stack([sum_by_term(errors * scale * total) for total in sums])
        return (
            term_ids,
            counts,
            errors.sum(),
            sum_by_term(errors),
            grad - sum_by_term(errors * scale)[:, None] * factors,
        )


def find_term_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of `hashes` in the sorted `terms`, dropping out-of-vocabulary hashes."""
    indices = np.searchsorted(terms, hashes)
    in_bounds = indices < len(terms)
    return indices[in_bounds][terms[indices[in_bounds]] == hashes[in_bounds]]


def fit(
    terms: np.ndarray,
    evidence: np.ndarray,
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    schedule: TrainingSchedule,
) -> FactorizationMachine:
    """Fit a model by minimizing the total log loss with an L1 penalty on weights and an L2 penalty on factors.

    `evidence` is the size of each term's marginal effect on the log odds. As in the adaptive lasso, terms with weak
    evidence are penalized more, which keeps the thousands of neutral words in a long text from adding up.

    Updates are sparse, touching only the terms in the batch, so the vocabulary size needs no cap. Weights use adaptive
    dual averaging (Duchi, Hazan and Singer, 2011), which keeps a weight at 0 until its accumulated gradient exceeds its
    accumulated penalty. Factors use AdaGrad, with the L2 penalty spread evenly over each term's occurrences.
    """
    rng = np.random.default_rng(schedule.seed)
    prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    factors = 0.05 * rng.standard_normal((len(terms), schedule.rank), np.float32)
    model = FactorizationMachine(
        terms, prior, np.zeros(len(terms), np.float32), factors
    )
    if not len(terms):
        return model
    doc_freq, neg_grad_sum, weight_grad_sq, factor_grad_sq = np.zeros(
        (4, len(terms)), np.float32
    )
    for example in examples:
        doc_freq[example] += 1
    l1_penalty = schedule.weight_penalty / np.square(np.maximum(evidence, 0.01) / 3)
    bias_grad_sq = 0.0
    n_batches = math.ceil(len(labels) / schedule.batch_size)
    for epoch in range(
        1, 1 + max(schedule.passes, math.ceil(schedule.steps / n_batches))
    ):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            batch_examples = [examples[i] for i in batch]
            term_ids, counts, bias_grad, weight_grad, factor_grad = model.gradients(
                batch_examples, labels[batch]
            )
            factor_grad += (schedule.factor_penalty * counts / doc_freq[term_ids])[
                :, None
            ] * factors[term_ids]
            bias_grad_sq += bias_grad**2
            neg_grad_sum[term_ids] -= weight_grad
            weight_grad_sq[term_ids] += np.square(weight_grad)
            factor_grad_sq[term_ids] += np.square(factor_grad).mean(axis=1)
            threshold = epoch * l1_penalty[term_ids]
            soft_thresholded = neg_grad_sum[term_ids] - np.clip(
                neg_grad_sum[term_ids], -threshold, threshold
            )
            model.bias[0] -= (
                schedule.weight_rate * bias_grad / math.sqrt(bias_grad_sq + 1)
            )
            model.weights[term_ids] = (
                schedule.weight_rate
                * soft_thresholded
                / np.sqrt(weight_grad_sq[term_ids] + 1)
            )
            factors[term_ids] -= (
                schedule.factor_rate
                * factor_grad
                / np.sqrt(factor_grad_sq[term_ids, None] + 1e-3)
            )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
