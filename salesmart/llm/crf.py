"""Forward-backward for a linear-chain conditional random field (Lafferty et al., ICML 2001).

Sequences are concatenated into one chain that resets at each sequence boundary. The chain is split
into equal-length chunks processed in vectorised passes, so one long sequence is as fast as many
short ones. Passes repeat until each chunk's incoming message matches the previous chunk's outgoing
message.
"""

import numpy as np

_CHUNK_LENGTH = 128


class ChainPosterior:
    """Label posterior given emission ``scores`` (words by labels) and ``transitions`` scores."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ) -> None:
        label_scores = np.ascontiguousarray(scores.T, dtype=np.float64)
        self._evidence = np.exp(label_scores - label_scores.max(axis=0))
        self._steps = np.exp(transitions)
        self._is_border = np.zeros(len(scores) + 1, bool)
        self._is_border[offsets] = True
        self._forward = _forward_messages(
            self._evidence, self._steps.T, self._is_border[:-1]
        )
        backward = _forward_messages(
            self._evidence[:, ::-1], self._steps, self._is_border[:0:-1]
        )
        self._backward = backward[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal label probabilities with shape (words, labels)."""
        joint = self._forward * self._evidence * self._backward
        return (joint / joint.sum(axis=0)).T

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition counts, indexed by (previous label, next label)."""
        left = (self._forward * self._evidence)[:, :-1]
        right = (self._backward * self._evidence)[:, 1:]
        normalizers = (left * (self._steps @ right)).sum(axis=0)
        return self._steps * ((left * ~self._is_border[1:-1] / normalizers) @ right.T)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each word's incoming message from the preceding words, with shape (labels, words)."""
    num_labels, num_words = emissions.shape
    padding = -num_words % _CHUNK_LENGTH
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    num_chunks = emissions.shape[1] // _CHUNK_LENGTH
    emissions = (
        emissions.reshape(num_labels, num_chunks, _CHUNK_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    is_start = np.pad(is_start, (0, padding)).reshape(num_chunks, _CHUNK_LENGTH).T
    chunks_to_reset = list(map(np.flatnonzero, is_start))

    messages = np.zeros_like(emissions)
    message = np.ones((num_labels, num_chunks))
    while True:
        for position in range(_CHUNK_LENGTH):
            message[:, chunks_to_reset[position]] = 1
            # Converged: once a message matches the previous pass, all later ones will match too.
            if position % 8 == 0 and np.allclose(
                message, messages[position], rtol=1e-12, atol=0
            ):
                return messages.transpose(1, 2, 0).reshape(num_labels, -1)[
                    :, :num_words
                ]
            messages[position] = message
            belief = message * emissions[position]
            message = transitions @ (belief / belief.sum(axis=0))
        message = np.roll(message, 1, axis=1)
