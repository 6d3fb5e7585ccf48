"""A generalised additive classifier with pairwise interactions, based on Lou, Caruana, Gehrke and Hooker (2013).

The log-odds are an intercept plus one lookup table entry per feature and per selected feature pair. Cyclic
boosting updates each term's table with a shallow tree scaled by the learning rate. Trees are fitted to
gradient histograms over the table's cells, so only the tables need to be stored after training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0
_VALIDATION_STRIDE = 6
_MIN_VALIDATION_ROWS = 50


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Training runs up to `cycles` passes over all terms, and stops early after `patience` passes
    without an improvement in validation loss.
    """

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 150
    patience: int = 8
    learning_rate: float = 0.05


class Term(NamedTuple):
    """A lookup table over one or two features, with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(rows)) for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the interactions that best explain the residuals. Rows must be in random order.

    Unless both classes are present, the model is only a smoothed intercept (probability 0.5 for empty input).
    """
    num_positives = labels.sum()
    model = AdditiveModel(
        float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))), []
    )
    if not 0 < num_positives < len(labels):
        return model

    main_edges = [_bin_edges(values, config.bins) for values in rows.T]
    model = _boost(
        model,
        [_init_term((feature,), main_edges) for feature in range(len(main_edges))],
        rows,
        labels,
        config,
    )

    pair_edges = [_bin_edges(values, config.pair_bins) for values in rows.T]
    bin_indices = [
        np.searchsorted(edges, values) for edges, values in zip(pair_edges, rows.T)
    ]
    derivatives = _loss_derivatives(model.log_odds(rows), labels)

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bin_indices[feature] for feature in term.features], term.table.shape
        )
        return _interaction_gain(
            _build_gradient_histogram(cells, derivatives, term.table.shape)
        )

    pair_terms = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    return _boost(
        model,
        sorted(pair_terms, key=score_interaction, reverse=True)[: config.pairs],
        rows,
        labels,
        config,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges, each shifted halfway to the next distinct value so none falls on tied values."""
    distinct = np.unique(values).astype(np.float64)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    indices = (
        np.unique(np.minimum(indices, len(distinct) - 2))
        if len(distinct) > 1
        else indices[:0]
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _init_term(features: tuple[int, ...], all_edges: Sequence[np.ndarray]) -> Term:
    edges = tuple(all_edges[feature] for feature in features)
    return Term(
        features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> AdditiveModel:
    """Boost `terms` and return the model extended with their state at the lowest validation loss."""
    holdout_size = len(labels) // _VALIDATION_STRIDE
    # Early stopping is too noisy on a tiny holdout, so in that case train and validate on all rows.
    validation, training = (
        (slice(holdout_size), slice(holdout_size, None))
        if holdout_size >= _MIN_VALIDATION_ROWS
        else (slice(None),) * 2
    )
    cells = [term.cells(rows) for term in terms]
    log_odds = model.log_odds(rows)

    def compute_validation_loss() -> float:
        return np.logaddexp(
            0, log_odds[validation] * (1 - 2 * labels[validation])
        ).mean()

    best_terms = []
    best_loss = compute_validation_loss()
    best_cycle = 0
    for cycle in range(1, config.cycles + 1):
        for term, term_cells in zip(terms, cells):
            histogram = _build_gradient_histogram(
                term_cells[training],
                _loss_derivatives(log_odds[training], labels[training]),
                term.table.shape,
            )
            step = config.learning_rate * _grow_tree(histogram, depth=2)
            term.table[...] += step
            log_odds += step.take(term_cells)
        if (current_loss := compute_validation_loss()) < best_loss - 1e-5:
            best_terms = [term._replace(table=term.table.copy()) for term in terms]
            best_loss = current_loss
            best_cycle = cycle
        elif cycle - best_cycle >= config.patience:
            break
    return model._replace(terms=model.terms + best_terms)


def _loss_derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the logistic loss for each row."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _build_gradient_histogram(
    cells: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, derivative, int(np.prod(shape))).reshape(shape)
            for derivative in derivatives
        ]
    )


def _gain(histogram: np.ndarray) -> np.ndarray:
    return histogram[0] ** 2 / (histogram[1] + _L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis. The final entry represents no split."""
    left_sums = np.cumsum(histogram, axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _grow_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a shallow tree to a histogram of `_loss_derivatives` and return the Newton step for each table cell."""
    if histogram.ndim == 3:
        return _grow_pair_tree(histogram)
    split_index = (
        int(np.argmax(_split_gains(histogram))) + 1 if depth else histogram.shape[1]
    )
    if split_index == histogram.shape[1]:
        return np.full(
            split_index, histogram[0].sum() / (histogram[1].sum() + _L2_PENALTY)
        )
    return np.concatenate(
        [
            _grow_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis=1)
        ]
    )


def _pair_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain of each split on the first feature, followed by the best split on the second in each child."""
    left_sums = np.cumsum(histogram, axis=1)
    return _split_gains(left_sums).max(axis=1) + _split_gains(
        left_sums[:, -1:] - left_sums
    ).max(axis=1)


def _grow_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a two-level tree on a feature pair.

    Both levels are searched jointly because, for a pure interaction, no first split has any gain on its own.
    """
    transposed = histogram.swapaxes(1, 2)
    should_transpose = (
        _pair_split_gains(transposed).max() > _pair_split_gains(histogram).max()
    )
    histogram = transposed if should_transpose else histogram
    children = np.split(
        histogram, [np.argmax(_pair_split_gains(histogram)) + 1], axis=1
    )
    step = np.vstack(
        [
            np.tile(_grow_tree(child.sum(axis=1), depth=1), (child.shape[1], 1))
            for child in children
        ]
    )
    return step.T if should_transpose else step


def _interaction_gain(histogram: np.ndarray) -> float:
    """Return the extra gain of a two-feature tree over the best split on either feature alone."""
    joint_gain = max(
        _pair_split_gains(histogram).max(),
        _pair_split_gains(histogram.swapaxes(1, 2)).max(),
    )
    return joint_gain - max(
        _split_gains(histogram.sum(axis=axis)).max() for axis in (1, 2)
    )
