"""Unsupervised Fellegi-Sunter model for estimating whether two records refer to the same person.

A pair's comparison *pattern* is two bitmasks: the fields that agree, and the fields present in both records. A field
missing from either record contributes no evidence. The model is fitted on pair counts per pattern, so the size of
its input depends only on the number of fields.

A person has only a few records, so a value shared by many records is a common name or a placeholder. Its weight
therefore decays smoothly with its frequency, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import getbit, greatest, lit, log2, when

Pattern = tuple[int, int]

_ITERATIONS = 200
# Smoothing prior for sparse data: the assumed agreement rate among matches, weighted as ten observed pairs.
_ASSUMED_AGREEMENT, _ASSUMED_PAIRS = 0.8, 10.0
# Group size at which records with the same values are equally likely to be different people or the same person.
_GROUP_SIZE_MIDPOINT = 12


def group_size_confidence(group_size: Column | float) -> Column | float:
    """Return the probability that this many records with shared values can be one person: 0.99 for 5, 0.01 for 26."""
    return 1 / (1 + (group_size / _GROUP_SIZE_MIDPOINT) ** 6)


def to_exact_pattern_counts(
    cumulative_counts: Mapping[Pattern, float], num_fields: int
) -> dict[Pattern, float]:
    """Convert counts of pairs that agree on at least a set of fields to counts that agree on exactly that set."""
    counts = dict(cumulative_counts)
    for bit in (1 << index for index in range(num_fields)):
        for agreeing, present in counts:
            if not agreeing & bit:
                counts[agreeing, present] -= counts.get((agreeing | bit, present), 0)
    return counts


def _unpack_patterns(
    patterns: Sequence[Pattern], num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    bits = (
        np.array(patterns, dtype=int).reshape(-1, 2, 1) >> np.arange(num_fields)
    ) & 1
    return bits[:, 0], bits[:, 1]


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters for scoring record pairs by field agreement.

    Attributes:
        prior: Fraction of all pairs that are matches.
        same: Per-field m-probability, the agreement rate between records of the same person.
        chance: Per-field u-probability, the agreement rate between records of different people.
    """

    prior: float
    same: np.ndarray
    chance: np.ndarray

    @classmethod
    def fit(cls, counts: Mapping[Pattern, float], num_fields: int) -> MatchModel:
        """Fit the model by expectation-maximisation, starting from a duplicate registration rate of about 5%."""
        patterns = sorted(counts)
        pair_counts = np.array([counts[pattern] for pattern in patterns], dtype=float)
        agreeing, present = _unpack_patterns(patterns, num_fields)
        matches = np.zeros_like(pair_counts)
        prior = 0.1 / np.sqrt(2 * pair_counts.sum() + 1)
        for _ in range(_ITERATIONS):
            non_matches = pair_counts - matches
            u_probs = (non_matches @ agreeing + 0.5) / (non_matches @ present + 1)
            m_probs = (matches @ agreeing + _ASSUMED_AGREEMENT * _ASSUMED_PAIRS) / (
                matches @ present + _ASSUMED_PAIRS
            )
            # Enforce m >= u, because linkage relies on agreement weights being non-negative.
            model = cls(float(prior), np.maximum(m_probs, u_probs), u_probs)
            matches = pair_counts * model.probabilities(patterns)
            prior = (matches.sum() + 0.01) / (pair_counts.sum() + 1)
        return model

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-field agreement and disagreement weights, in bits."""
        return np.log2(self.same / self.chance), np.log2(
            (1 - self.same) / (1 - self.chance)
        )

    def probabilities(self, patterns: Sequence[Pattern]) -> np.ndarray:
        """Return the match probability for each comparison pattern."""
        agreeing, present = _unpack_patterns(patterns, len(self.same))
        agree_weights, disagree_weights = self.weights()
        log_odds = (
            np.log2(self.prior / (1 - self.prior))
            + agreeing @ agree_weights
            + (present - agreeing) @ disagree_weights
        )
        return 1 / (1 + np.exp2(-log_odds))

    def probability_in_block(
        self,
        frequencies: Sequence[Column],
        both_present: Column,
        block_size: Column,
        total_records: int,
    ) -> Column:
        """Like `probabilities`, for a pair within a block of `block_size` records out of `total_records`.

        For each field, `frequencies` holds the number of records with the shared value, or null if none is shared.
        The expected number of non-matches among them gives a value-specific u-probability. Large blocks start from
        lower prior odds, which enough rare values can outweigh.
        """
        log_odds = lit(float(np.log2(self.prior / (1 - self.prior)))) + log2(
            group_size_confidence(block_size)
        )
        field_params = zip(
            frequencies,
            self.same.tolist(),
            self.chance.tolist(),
            self.weights()[1].tolist(),
        )
        for index, (frequency, m_prob, u_prob, disagree_weight) in enumerate(
            field_params
        ):
            adjusted_u_prob = greatest(
                lit(u_prob),
                (frequency - 1)
                * (1 - group_size_confidence(frequency))
                / max(total_records, 1),
            )
            agree_weight = greatest(log2(m_prob / adjusted_u_prob), lit(0))
            log_odds += when(frequency.isNotNull(), agree_weight).otherwise(
                disagree_weight * getbit(both_present, lit(index))
            )
        return 1 / (1 + F.pow(2, -log_odds))
