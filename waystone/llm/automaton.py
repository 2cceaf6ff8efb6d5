"""An n-gram backoff automaton restricted to the states reachable from one block of documents.

Based on Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models"
(2003). Each state represents an n-gram history. It has an arc for every word that followed it in training, and
a failure arc, taken when no other arc matches, that backs off to the history without its first word.

Counts are smoothed with a Dirichlet prior (MacKay and Peto, 1995), where h' is the backoff history:

    arc      P(w | h) = (count(h w) + prior * P(w | h')) / (count(h) + prior)
    failure  prior / (count(h) + prior)

Each state's probabilities sum to one, and weights depend only on n-grams present in the block.
"""

from __future__ import annotations

import numpy as np

from waystone.llm.batches import mix64

# End-of-document token, also used as the history for the next document's first word.
END_TOKEN = 0
# State representing the empty history.
ROOT_STATE = 0
# Tokens per lane. A stream is split into lanes that are processed together with vectorized operations.
LANE_TOKENS = 256


class Ngrams:
    """Index of the distinct n-grams in a stream of word IDs starting with `END_TOKEN`. N-grams never span documents.

    IDs are assigned in order of length from `ROOT_STATE`, so the unigram for word w has ID w + 1. Each n-gram has
    a `history` (all but the last word), last `word`, `suffix` (all but the first word) and a hash of its words.
    """

    def __init__(self, stream: np.ndarray, word_hashes: np.ndarray, order: int):
        self.vocabulary_size = vocab_size = len(word_hashes)
        self.history = np.full(vocab_size + 1, ROOT_STATE)
        self.suffix = np.full(vocab_size + 1, ROOT_STATE)
        self.word = np.arange(-1, vocab_size)
        self.by_length = [slice(1, vocab_size + 1)]
        self._hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes])
        self._longest = stream + 1

        positions = np.arange(1, len(stream))
        for length in range(2, order + 1):
            unique_keys, inverse = np.unique(
                self._longest[positions - 1] * vocab_size + stream[positions],
                return_inverse=True,
            )
            history, word = np.divmod(unique_keys, vocab_size)
            suffix = np.empty_like(word)
            suffix[inverse] = self._longest[positions]
            self._longest[positions] = len(self.word) + inverse
            self.by_length.append(slice(len(self.word), len(self.word) + len(word)))
            self.history = np.concatenate([self.history, history])
            self.suffix = np.concatenate([self.suffix, suffix])
            self.word = np.concatenate([self.word, word])
            self._hashes = np.concatenate(
                [self._hashes, mix64(self._hashes[history]) + word_hashes[word]]
            )
            positions = positions[stream[positions - length + 1] != END_TOKEN]

    def keys(self) -> np.ndarray:
        """Return a 63-bit key for each non-root n-gram, stable across blocks. Only unigram keys are odd."""
        keys = (self._hashes[1:] >> 2 << 1).astype(np.int64)
        keys[: self.vocabulary_size] |= 1
        return keys

    def counts(self, token_mask: np.ndarray) -> np.ndarray:
        """Count how often each non-root n-gram ends at a token selected by `token_mask`, a mask over `stream[1:]`."""
        counts = np.bincount(self._longest[1:][token_mask], minlength=len(self.word))
        for order_slice in reversed(self.by_length[1:]):
            np.add.at(counts, self.suffix[order_slice], counts[order_slice].copy())
        return counts[1:]


class BackoffAutomaton:
    """A weighted finite-state automaton with log10 weights on its word and failure (backoff) arcs."""

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        prior: float,
    ):
        """Build from the training `counts` of non-root n-grams, using `unigram_probs` for the root state's arcs."""
        counts = np.concatenate([[0], counts])
        unigram_slice, *higher_order_slices = ngrams.by_length
        probs = np.ones(len(counts))
        probs[unigram_slice] = unigram_probs
        for order_slice in higher_order_slices:
            smoothed_counts = (
                counts[order_slice] + prior * probs[ngrams.suffix[order_slice]]
            )
            probs[order_slice] = smoothed_counts / (
                counts[ngrams.history[order_slice]] + prior
            )

        is_arc = counts > 0
        is_arc[unigram_slice] = True
        arcs = np.flatnonzero(is_arc)
        self._order = len(ngrams.by_length)
        self._vocabulary_size = ngrams.vocabulary_size
        self._arc_labels = (
            ngrams.history[arcs] * ngrams.vocabulary_size + ngrams.word[arcs]
        )
        self._arc_weights = np.log10(probs[arcs])
        targets = np.where(ngrams.word[arcs] == END_TOKEN, END_TOKEN + 1, arcs)
        self._arc_targets = np.where(
            targets >= ngrams.by_length[-1].start, ngrams.suffix[targets], targets
        )
        self._failure_targets = ngrams.suffix
        self._failure_weights = np.log10(
            prior / (counts[: ngrams.by_length[-1].start] + prior)
        )

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the first, scanning left to right.

        A state depends only on the previous order - 1 tokens. Each lane warms up on that many tokens, so it
        reaches its own first token in the same state as a sequential scan of the whole stream.
        """
        lane_starts = np.arange(1, len(stream), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        offsets = range(1 - self._order, min(LANE_TOKENS, len(stream)))
        weights = [
            self._advance(states, stream.take(lane_starts + offset, mode="clip"))
            for offset in offsets
        ]
        return np.stack(weights[self._order - 1 :], axis=1).ravel()[: len(stream) - 1]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one word each, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            current_states = states[active_lanes]
            labels = current_states * self._vocabulary_size + word_ids[active_lanes]
            arcs = np.searchsorted(self._arc_labels, labels, side="right") - 1
            has_arc = self._arc_labels[arcs] == labels
            weights[active_lanes] += np.where(
                has_arc, self._arc_weights[arcs], self._failure_weights[current_states]
            )
            states[active_lanes] = np.where(
                has_arc, self._arc_targets[arcs], self._failure_targets[current_states]
            )
            active_lanes = active_lanes[~has_arc]
        return weights
