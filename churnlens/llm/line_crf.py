"""A linear-chain conditional random field that labels the lines of a text as boilerplate (0) or content (1)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from churnlens.llm.fitting import minimize


@dataclass(frozen=True)
class LineCrf:
    """A CRF with emission score ``features @ weights`` for content lines and ``transitions[a, b]`` from label a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely line labels for each text using Viterbi decoding. Ties resolve to content."""
        (stay_boilerplate, enter_content), (leave_content, stay_content) = (
            self.transitions.tolist()
        )
        # With two labels, it is enough to track the margin between the best paths ending in content and in boilerplate.
        margins = (features @ self.weights).tolist()
        is_content = [True] * len(margins)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for line in range(start + 1, end):
                prev_margin = margins[line - 1]
                margins[line] += max(prev_margin + stay_content, enter_content) - max(
                    prev_margin + leave_content, stay_boilerplate
                )
            threshold = 0.0
            for line in range(end - 1, start - 1, -1):
                is_content[line] = margins[line] >= threshold
                threshold = (
                    enter_content - stay_content
                    if is_content[line]
                    else stay_boilerplate - leave_content
                )
        return np.array(is_content, bool)


def fit_crf(features: np.ndarray, labels: np.ndarray, penalty: float) -> LineCrf:
    """Fit a CRF by L2-regularized maximum likelihood on equal-length sequences, indexed ``features[sequence, line]``."""
    transition_counts = np.bincount(
        (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
    )
    observed = np.append(features[labels == 1].sum(0), transition_counts)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, content_probs, expected_transitions = _forward_backward(
            features @ parameters[:-4], parameters[-4:].reshape(2, 2)
        )
        expected = np.append(
            np.tensordot(content_probs, features, 2), expected_transitions
        )
        loss = (
            log_partition
            - parameters @ observed
            + penalty / 2 * (parameters @ parameters)
        )
        return loss, expected - observed + penalty * parameters

    fitted = minimize(loss_and_gradient, np.zeros(len(observed)))
    return LineCrf(fitted[:-4], fitted[-4:].reshape(2, 2))


def _forward_backward(
    content_scores: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, per-line content marginals and expected transition counts."""
    emissions = np.stack([np.zeros_like(content_scores), content_scores]).T
    forward = emissions.copy()
    backward = np.zeros(emissions.shape)
    for line in range(1, len(emissions)):
        incoming = forward[line - 1, :, :, None] + transitions
        forward[line] += np.logaddexp(incoming[:, 0], incoming[:, 1])
        outgoing = transitions + (emissions[-line] + backward[-line])[:, None, :]
        backward[-line - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
    log_partitions = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
    backward -= log_partitions[:, None]
    transition_probs = np.exp(
        forward[:-1, :, :, None] + transitions + (emissions + backward)[1:, :, None, :]
    )
    return (
        log_partitions.sum(),
        np.exp(forward + backward)[..., 1].T,
        transition_probs.sum((0, 1)),
    )
