"""A linear-chain conditional random field (CRF) that tags each token 0 or 1.

Each token has a 2x2 matrix of potentials, indexed by previous and current tag. At the start of a
sequence both rows are equal, which removes the dependency on the previous tag, so any number of
sequences can be processed as one chain. Forward-backward multiplies adjacent matrices up a binary
tree and propagates the messages back down. This takes O(n) work in O(log n) array operations,
regardless of individual sequence lengths.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillsight.llm.learning import minimize

UNKNOWN = -1

# Clip log potentials to this magnitude so that the product of two potentials cannot underflow.
_MAX_LOG_POTENTIAL = 60.0
_START = 2


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences. Token ``holders[i]`` has feature ``features[i]``."""

    is_first: np.ndarray
    holders: np.ndarray
    features: np.ndarray

    def only(self, token_mask: np.ndarray) -> Self:
        """Filter tokens by a boolean mask, starting a new sequence after each dropped token."""
        is_first = self.is_first | ~np.roll(token_mask, 1)
        feature_mask = token_mask[self.holders]
        token_indices = (np.cumsum(token_mask) - 1)[self.holders[feature_mask]]
        return TokenSequences(
            is_first[token_mask], token_indices, self.features[feature_mask]
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted linear-chain CRF.

    Attributes:
        weights: Each feature's contribution to the log potential of tag 1.
        transitions: Log potentials of both tags after tag 0, after tag 1 and at a sequence start.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        tokens: TokenSequences,
        tags: np.ndarray,
        feature_count: int,
        penalty: float,
        steps: int,
    ) -> Self:
        """Maximise the likelihood of the known tags, marginalising over ``UNKNOWN`` tags."""
        is_allowed = np.stack([tags != 1, tags != 0])

        def build_model(parameters: np.ndarray) -> Self:
            return cls(parameters[6:], parameters[:6].reshape(3, 2))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            potentials = build_model(parameters)._potentials(tokens)
            log_z, expected = _pair_marginals(potentials)
            log_z_constrained, observed = _pair_marginals(potentials * is_allowed)
            residuals = expected - observed
            start_residuals = residuals[..., tokens.is_first].sum(axis=2)
            feature_residuals = residuals[:, 1].sum(axis=0)[tokens.holders]
            gradient = np.concatenate(
                [
                    (residuals.sum(axis=2) - start_residuals).ravel(),
                    start_residuals.sum(axis=0),
                    np.bincount(tokens.features, feature_residuals, feature_count),
                ]
            )
            loss = log_z - log_z_constrained + penalty / 2 * np.square(parameters).sum()
            return loss, gradient + penalty * parameters

        initial = np.zeros(6 + feature_count)
        return build_model(
            minimize(compute_loss_and_gradient, initial, steps)
            if len(tags)
            else initial
        )

    def marginals(self, tokens: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole sequence."""
        if not len(tokens.is_first):
            return np.zeros(0)
        return _pair_marginals(self._potentials(tokens))[1][:, 1].sum(axis=0)

    def _potentials(self, tokens: TokenSequences) -> np.ndarray:
        """Compute the potentials, indexed by previous tag, current tag and token."""
        scores = np.bincount(
            tokens.holders, self.weights[tokens.features], len(tokens.is_first)
        )
        transitions = _clipped_exp(self.transitions)[..., None]
        potentials = np.repeat(transitions[:_START], len(scores), axis=2)
        potentials[..., np.flatnonzero(tokens.is_first)] = transitions[_START]
        potentials[:, 1] *= _clipped_exp(scores)
        return potentials


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(values, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL))


def _pair_marginals(potentials: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the log partition function and the pairwise tag marginals at each token."""
    log_z, forward, backward = _forward_backward(potentials)
    marginals = np.einsum("it,ijt,jt->ijt", forward, potentials, backward)
    marginals /= marginals.sum(axis=(0, 1))
    return log_z, marginals


def _forward_backward(potentials: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function and the forward and backward messages into each matrix."""
    count = potentials.shape[2]
    if count == 1:
        return np.log(potentials[0].sum()), np.ones((2, 1)), np.ones((2, 1))
    if count % 2:
        potentials = np.concatenate([potentials, np.eye(2)[..., None]], axis=2)
    left = potentials[..., 0::2]
    right = potentials[..., 1::2]
    products = np.einsum("ijt,jkt->ikt", left, right)
    scales = products.sum(axis=(0, 1))
    log_z, parent_forward, parent_backward = _forward_backward(products / scales)

    forward, backward = np.empty((2, *potentials.shape[1:]))
    forward[:, 0::2], backward[:, 1::2] = parent_forward, parent_backward
    forward[:, 1::2] = _normalise(np.einsum("it,ijt->jt", parent_forward, left))
    backward[:, 0::2] = _normalise(np.einsum("ijt,jt->it", right, parent_backward))
    return log_z + np.log(scales).sum(), forward[:, :count], backward[:, :count]


def _normalise(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=0)
