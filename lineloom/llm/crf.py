"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

import logging
from dataclasses import dataclass

import numpy as np

logger = logging.getLogger(__name__)

PRIOR_VARIANCE = 1.0
MAX_STEPS = 1000
CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``features @ weights`` is the emission score of label 1, and ``transitions[a, b]`` is the
    transition score from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return a sequence's most likely labels using Viterbi decoding. Ties go to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 >= best_0]
        for predecessors in reversed(backpointers):
            labels.append(predecessors[labels[-1]])
        return labels[::-1]

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return label 1 marginals and expected transition counts for equal-length sequences."""
        scores = features @ self.weights
        emissions = np.exp(np.stack([-scores, scores], axis=-1) / 2).swapaxes(0, 1)
        exp_transitions = np.exp(self.transitions)
        forward = [_normalize(emissions[0])]
        backward = [np.ones_like(emissions[0])]
        for forward_emission, backward_emission in zip(emissions[1:], emissions[:0:-1]):
            forward.append(_normalize(forward[-1] @ exp_transitions * forward_emission))
            backward.append(
                _normalize(backward[-1] * backward_emission @ exp_transitions.T)
            )
        forward = np.array(forward)
        backward = np.array(backward[::-1])
        before = forward[:-1].reshape(-1, 2)
        after = (emissions * backward)[1:].reshape(-1, 2)
        normalizers = (before @ exp_transitions * after) @ np.ones((2, 1))
        return _normalize(forward * backward)[..., 1].T, exp_transitions * (
            before.T @ (after / normalizers)
        )

    def refitted(self, features: np.ndarray, labels: np.ndarray) -> "ChainCrf":
        """Return the MAP estimate for labelled equal-length sequences, with this CRF as the prior.

        Uses Rprop (Riedmiller and Braun, 1993): each parameter has its own step size, which grows
        while its gradient keeps the same sign and shrinks when the sign flips.
        """
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        prior = np.append(self.weights, self.transitions)
        params = prior
        steps = np.full(len(prior), 0.1)
        direction = np.zeros(len(prior))
        for _ in range(MAX_STEPS):
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
            if steps.max() < CONVERGENCE_TOLERANCE:
                return model
            probs, expected = model.marginals(features)
            gradient = np.append(
                np.tensordot(labels - probs, features), observed - expected.ravel()
            )
            grad_sign = np.sign(gradient - (params - prior) / PRIOR_VARIANCE)
            should_shrink = (grad_sign * direction < 0) | (grad_sign == 0)
            steps = np.minimum(
                steps * np.select([should_shrink, direction == 0], [0.5, 1.0], 1.2), 1.0
            )
            direction = np.where(should_shrink, 0, grad_sign)
            params = params + direction * steps
        logger.warning("the field had not settled after %d steps", MAX_STEPS)
        return model


def _normalize(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
