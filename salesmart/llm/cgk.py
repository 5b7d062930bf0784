"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, STOC 2016).

The CGK embedding is a random walk over a sequence. Each step emits the current symbol, then
advances the pointer or not based on a hash of the step and that symbol. Walks misaligned by an edit
drift until they resynchronise, so a small edit distance maps to a small Hamming distance. A
signature hashes a few sampled positions of the embedding; independent repetitions increase recall.
"""

import math
from dataclasses import dataclass

import numpy as np

from salesmart.llm.batches import mixed

SAMPLED_POSITIONS = 3

_TRIALS = 1_000
_REPETITIONS_PER_ROUND = 4


@dataclass(frozen=True)
class Signer:
    """Computes LSH signatures for windows of ``width`` symbols.

    For each repetition, ``coins`` holds the per-step hash multipliers and ``places`` holds the
    sampled positions.
    """

    width: int
    coins: np.ndarray
    places: np.ndarray

    @classmethod
    def for_recall(
        cls, width: int, num_edits: int, recall: float, seed: int
    ) -> "Signer":
        """Build a signer with enough repetitions to reach ``recall`` at ``num_edits`` edits.

        The embedding's distortion is only known up to a constant, so recall is measured on randomly
        edited random sequences and must meet the target with a margin for sampling error.
        """
        rng = np.random.default_rng([seed, width, num_edits])
        originals, edited = _generate_edited_pairs(rng, width, num_edits)
        allowed_misses = (1 - recall) * _TRIALS
        signers, missed = [], np.arange(_TRIALS)
        while not signers or len(missed) > max(
            allowed_misses - 2 * math.sqrt(allowed_misses), 0
        ):
            signers.append(signer := cls._random(rng, width, _REPETITIONS_PER_ROUND))
            missed = missed[
                (signer.sign(originals[missed]) != signer.sign(edited[missed])).all(0)
            ]
        multipliers = np.vstack([signer.coins for signer in signers])
        return cls(width, multipliers, np.vstack([signer.places for signer in signers]))

    @classmethod
    def _random(
        cls, rng: np.random.Generator, width: int, repetitions: int
    ) -> "Signer":
        """Build a random signer that samples one position from each equal segment of the walk.

        A walk takes two steps per symbol on average.
        """
        num_steps = 2 * width
        multipliers = rng.integers(
            0, 1 << 64, (repetitions, num_steps), np.uint64
        ) | np.uint64(1)
        samples = np.arange(SAMPLED_POSITIONS) + rng.random(
            (repetitions, SAMPLED_POSITIONS)
        )
        return cls(
            width, multipliers, (samples * num_steps / SAMPLED_POSITIONS).astype(int)
        )

    def sign(self, windows: np.ndarray) -> np.ndarray:
        """Return signatures with shape (repetitions, windows). Input symbols must be hashes."""
        # Pad each window with a zero sentinel. It hashes to zero, so the pointer never passes it.
        symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(
            np.arange(len(windows)) * (self.width + 1), (len(self.coins), 1)
        )
        signatures = np.repeat(self.coins[:, :1], len(windows), axis=1)
        for step in range(self.places.max() + 1):
            emitted = symbols[pointers]
            sampled_reps = np.flatnonzero((self.places == step).any(axis=1))
            signatures[sampled_reps] = mixed(
                signatures[sampled_reps], emitted[sampled_reps]
            )
            emitted *= self.coins[:, step, None]
            pointers += emitted.view(np.int64) < 0
        return signatures


def _generate_edited_pairs(
    rng: np.random.Generator, width: int, num_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random windows and copies with random substitutions, insertions and deletions."""
    sequences = rng.integers(1, 1 << 64, (_TRIALS, width + 2 * num_edits), np.uint64)
    originals = sequences[:, :width]
    columns = np.arange(sequences.shape[1])
    for _ in range(num_edits):
        edit_position = rng.integers(0, width, (_TRIALS, 1))
        shift = rng.integers(-1, 2, (_TRIALS, 1))
        source_indices = np.clip(
            columns + shift * (columns >= edit_position), 0, columns[-1]
        )
        new_symbols = rng.integers(1, 1 << 64, (_TRIALS, 1), np.uint64)
        shifted = np.take_along_axis(sequences, source_indices, axis=1)
        sequences = np.where(
            (columns == edit_position) & (shift < 1), new_symbols, shifted
        )
    return originals, sequences[:, :width]
