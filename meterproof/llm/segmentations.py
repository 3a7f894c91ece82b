"""Subword segmentation lattices, and marginal probabilities over all segmentations of a word.

Thousands of equal-length words are processed per batch, so each step is one vectorised array operation.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np


class Vocabulary:
    """A trie of subword pieces, which must include all 256 single bytes so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("the vocabulary must hold all 256 single bytes")
        self.size = len(pieces)
        proper_prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece))
        }
        # Node 0 is the dead state and node 1 is the root. Internal nodes are numbered before leaves.
        node_prefixes = [
            *sorted(proper_prefixes),
            *sorted(set(pieces) - proper_prefixes),
        ]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(node_prefixes, 1)}
        self._n_stems = len(proper_prefixes)
        self._steps = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_prefixes[1:]],
            np.int32,
        )
        self._piece_at = np.full(len(node_ids) + 1, -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a ``tiktoken`` file, which has a base64-encoded piece and its rank on each line."""
        pieces = (
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls([piece for piece in pieces if piece])

    @cached_property
    def _next_node(self) -> np.ndarray:
        """Transition table indexed by internal node and byte. It is large and sparse, so each worker builds its own."""
        transitions = np.zeros((self._n_stems + 2) * 256, np.int32)
        transitions[self._steps] = np.arange(2, len(self._steps) + 2)
        return transitions

    def pieces_in(self, word_bytes: np.ndarray) -> np.ndarray:
        """Given one word per column, return piece ids by length, end position and word; -1 where none matches."""
        layers = []
        nodes = np.ones(word_bytes.shape, np.int32)
        while nodes.any():
            nodes = self._next_node.take(
                nodes * 256 + word_bytes[len(layers) :], mode="clip"
            )
            layers.append(
                np.pad(
                    self._piece_at.take(nodes),
                    ((len(layers), 0), (0, 0)),
                    constant_values=-1,
                )
            )
            nodes = nodes[:-1]
        return np.stack(layers)


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


class Lattice:
    """Segmentation lattice for a byte matrix with one word per row.

    Each occurrence of a piece is an edge; ``pieces`` and ``words`` hold each edge's piece id and word index.
    """

    def __init__(self, word_bytes: np.ndarray, vocabulary: Vocabulary) -> None:
        piece_ids = vocabulary.pieces_in(np.ascontiguousarray(word_bytes.T))
        self._shape = piece_ids.shape
        self._edges = np.flatnonzero(piece_ids >= 0)
        self.pieces = piece_ids.take(self._edges)
        self._edge_at = np.full(piece_ids.shape, len(self._edges), np.int32)
        self._edge_at.put(self._edges, np.arange(len(self._edges)))

    @property
    def words(self) -> np.ndarray:
        return self._edges % self._shape[2]

    def _arriving(self, scores: np.ndarray) -> list[np.ndarray]:
        """Return the scores of the edges ending at each byte position, from shortest piece to longest."""
        padded = np.concatenate([scores, np.full_like(scores[:1], -np.inf)])
        return [
            padded.take(self._edge_at[: end + 1, end], axis=0)
            for end in range(self._shape[1])
        ]

    @staticmethod
    def _forward(incoming_scores: list[np.ndarray]) -> np.ndarray:
        log_alpha = np.zeros(
            (len(incoming_scores) + 1, *incoming_scores[0].shape[1:]),
            incoming_scores[0].dtype,
        )
        for end, scores in enumerate(incoming_scores):
            log_alpha[end + 1] = _log_sum_exp(
                log_alpha[end::-1][: len(scores)] + scores
            )
        return log_alpha

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        """Run the forward algorithm. Takes one row of log probabilities per edge and returns one row per word."""
        return self._forward(self._arriving(scores))[-1]

    def posteriors(self, scores: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is used in its word's segmentation.

        A backward pass distributes the probability of each piece boundary among its incoming edges.
        """
        incoming_scores = self._arriving(scores)
        log_alpha = self._forward(incoming_scores)
        edge_posteriors = np.zeros(self._shape, scores.dtype)
        boundary_probs = np.zeros_like(log_alpha)
        boundary_probs[-1] = 1
        for end in reversed(range(len(incoming_scores))):
            n_lengths = len(incoming_scores[end])
            conditional_probs = np.exp(
                log_alpha[end::-1][:n_lengths]
                + incoming_scores[end]
                - log_alpha[end + 1]
            )
            edge_posteriors[:n_lengths, end] = (
                boundary_probs[end + 1] * conditional_probs
            )
            boundary_probs[end::-1][:n_lengths] += edge_posteriors[:n_lengths, end]
        return edge_posteriors.take(self._edges)
