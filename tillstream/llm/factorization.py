"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

A row's log-odds are the sum of a bias, linear terms and pairwise feature interactions. Each interaction weight is
the dot product of two features' latent factors, so all pairs can be summed in time linear in the row's length.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tillstream.llm import ragged

_Z_SCORE_THRESHOLD = 3.0


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix where row i holds the next `lengths[i]` `features` and `values`. Features are unique per row."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        entry_idx = ragged.concat_ranges(
            ragged.lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.features[entry_idx], self.values[entry_idx]
        )

    def renumbered(self, index_map: np.ndarray) -> "SparseRows":
        """Remap feature IDs through `index_map`, dropping features that map to a negative index."""
        features = index_map.take(self.features, mode="clip")
        is_mapped = features >= 0
        lengths = np.diff(
            ragged.lengths_to_offsets(is_mapped)[
                ragged.lengths_to_offsets(self.lengths)
            ]
        )
        return SparseRows(lengths, features[is_mapped], self.values[is_mapped])

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(self.lengths), *entry_values.shape[1:]), np.float32)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            entry_values, ragged.lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        )
        return totals


@dataclass(frozen=True)
class TrainingConfig:
    """AdaGrad settings for `steps` mini-batches. `factor_decay` is the precision of a Gaussian prior on the factors."""

    rank: int = 4
    steps: int = 150
    batch_rows: int = 256
    min_rows_per_feature: int = 2
    weight_rate: float = 30.0
    factor_rate: float = 0.1
    factor_decay: float = 5.0
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Model with one row of `weights` and `factors` per ID in `features`. Other features were too rare to learn."""

    features: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Minimize the logistic loss. If either class is missing from `labels`, fit only the smoothed class prior."""
        rng = np.random.default_rng(config.seed)
        is_trainable = (
            np.bincount(rows.features, minlength=n_features)
            >= config.min_rows_per_feature
        )
        is_trainable &= 0 < labels.sum() < len(labels)
        model = cls(
            features=np.flatnonzero(is_trainable).astype(np.int32),
            bias=float(
                np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))
            ),
            weights=np.zeros(is_trainable.sum(), np.float32),
            factors=rng.normal(0, 0.01, (is_trainable.sum(), config.rank)).astype(
                np.float32
            ),
        )
        if is_trainable.any():
            model._descend(rows, labels, config, rng)
        # Return a copy to drop the large cached `slots` lookup table.
        return replace(model)

    @cached_property
    def slots(self) -> np.ndarray:
        """Lookup table from feature ID to parameter row, or -1 if absent. The last entry covers all larger IDs."""
        index_map = np.full(self.features.max(initial=0) + 2, -1, np.int32)
        index_map[self.features] = np.arange(len(self.features))
        return index_map

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows.renumbered(self.slots))[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, each entry's factors scaled by its value, and their per-row sums."""
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = rows.sums(scaled_factors)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        log_odds = (
            self.bias
            + rows.sums(unary_terms).astype(float)
            + np.einsum("ij,ij->i", factor_sums, factor_sums) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), scaled_factors, factor_sums

    def _descend(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        size = len(self.weights)
        lr_scale = _feature_class_association(rows, labels, self.features)
        bias_accumulator = 1e-12
        weight_accumulator = np.full(size, 1e-12)
        factor_accumulator = np.full(size, 1e-8)
        for _ in range(config.steps):
            batch_idx = rng.choice(
                len(labels), min(config.batch_rows, len(labels)), replace=False
            )
            batch = rows.take(batch_idx).renumbered(self.slots)
            probabilities, scaled_factors, factor_sums = self._forward(batch)
            errors = (probabilities - labels[batch_idx]) / len(batch_idx)
            entry_grad = np.repeat(errors, batch.lengths) * batch.values
            cross_sums = np.repeat(factor_sums, batch.lengths, axis=0) - scaled_factors
            weight_grad = np.bincount(batch.features, entry_grad, size)
            factor_grad = np.column_stack(
                [
                    np.bincount(batch.features, entry_grad * col, size)
                    for col in cross_sums.T
                ]
            )

            bias_accumulator += errors.sum() ** 2
            weight_accumulator += weight_grad**2
            factor_accumulator += (
                np.einsum("ij,ij->i", factor_grad, factor_grad) / config.rank
            )
            factor_lr = (config.factor_rate / np.sqrt(factor_accumulator))[:, None]
            self.bias -= 0.5 * errors.sum() / np.sqrt(bias_accumulator)
            self.weights -= (
                config.weight_rate
                * lr_scale
                * weight_grad
                / np.sqrt(weight_accumulator)
            )
            self.factors -= factor_lr * factor_grad
            self.factors /= 1 + factor_lr * config.factor_decay / len(labels)


def _feature_class_association(
    rows: SparseRows, labels: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Score each feature from 0 to 1 by its association with either class, beyond what is expected by chance.

    The score scales the learning rate of the feature's weight. Among hundreds of thousands of features, this lets
    the few discriminative ones gain weight before the many that merely co-occur with them.
    """
    prior = labels.mean()
    positive_features = rows.features[np.repeat(labels > 0, rows.lengths)]
    counts = np.bincount(rows.features)[features]
    excess = (
        np.bincount(positive_features, minlength=features[-1] + 1)[features]
        - prior * counts
    )
    significant_excess = (
        np.abs(excess) - _Z_SCORE_THRESHOLD * np.sqrt(counts * prior * (1 - prior))
    ).clip(min=0)
    return significant_excess / (counts + 1) / max(prior, 1 - prior)
