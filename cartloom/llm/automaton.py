"""A word-level Aho-Corasick automaton stored in flat arrays."""

from __future__ import annotations

import numpy as np

from cartloom.llm.arrays import run_starts, sorted_distinct, expand_runs
from cartloom.llm.words import Words

# Text is split into chunks of this many words, which are scanned in lockstep as vector lanes.
_LANE_WORDS = 64
_NO_EDGE = np.iinfo(np.int64).max


class WindowAutomaton:
    """Matches every ``window``-word n-gram of the given items. Shorter items are matched in full.

    State 0 is the root, and states are numbered in breadth-first order. The sorted ``_edges``
    array holds ``parent * alphabet size + symbol``, and edge i leads to state i + 1.
    """

    def __init__(self, items: Words, window: int) -> None:
        self._window = window
        self._alphabet, symbols = np.unique(items.hashes(), return_inverse=True)
        self._edges = np.array([_NO_EDGE])
        self._fallback = np.zeros(1, np.int32)
        self._longest_match = np.zeros(1, np.int32)
        self._level_starts = []
        self._n_items = len(items.counts)

        ngram_len = np.minimum(items.counts, window)
        item_idx, offset = expand_runs(
            np.where(ngram_len > 0, items.counts - ngram_len + 1, 0)
        )
        position = items.bounds[item_idx] + offset
        state = np.zeros(len(item_idx), np.int64)
        outputs = [np.zeros(0, np.int64)]
        while len(item_idx):
            state = self._add_level(state, symbols[position])
            is_end = ngram_len[item_idx] == len(self._level_starts)
            self._longest_match[state[is_end]] = state[is_end]
            outputs.append(
                sorted_distinct(state[is_end] * self._n_items + item_idx[is_end])
            )
            item_idx = item_idx[~is_end]
            position = position[~is_end] + 1
            state = state[~is_end]
        self._endings = np.concatenate(outputs)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end index and pattern ID of every match."""
        patterns = self._longest_match[self._scan(words)]
        last_word_idx = np.flatnonzero(patterns)
        matches = [np.stack([last_word_idx + 1, patterns[last_word_idx]])]
        while matches[-1].size:
            end, pattern = matches[-1]
            suffix_pattern = self._longest_match[self._fallback[pattern]]
            matches.append(np.stack([end, suffix_pattern])[:, suffix_pattern > 0])
        end, pattern = np.hstack(matches)
        return end - np.searchsorted(self._level_starts, pattern, "right"), end, pattern

    def items_by_text(
        self, text_idx: np.ndarray, pattern: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, pattern) matches to sorted, distinct (text, item) index pairs."""
        n_states = len(self._fallback)
        text_idx, pattern = np.divmod(
            sorted_distinct(text_idx * n_states + pattern), n_states
        )
        low, high = np.searchsorted(
            self._endings, np.stack([pattern, pattern + 1]) * self._n_items
        )
        match, offset = expand_runs(high - low)
        item_idx = self._endings[low[match] + offset] % self._n_items
        return np.divmod(
            sorted_distinct(text_idx[match] * self._n_items + item_idx), self._n_items
        )

    def _add_level(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Extend the trie by one symbol per pattern and return the resulting states."""
        level_start = len(self._fallback)
        edges, edge_idx = np.unique(
            parents * len(self._alphabet) + symbols, return_inverse=True
        )
        parent, symbol = np.divmod(edges, len(self._alphabet))
        fallback = self._step(self._fallback[parent], symbol)
        self._edges = np.concatenate([self._edges[:-1], edges, [_NO_EDGE]])
        self._fallback = np.concatenate([self._fallback, fallback])
        self._longest_match = np.concatenate(
            [self._longest_match, self._longest_match[fallback]]
        )
        self._level_starts.append(level_start)
        return level_start + edge_idx

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol.

        Follows failure links until an edge matches, ending at the root if none does.
        """
        next_states = np.zeros(len(states), np.int32)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states.astype(np.int64) * len(self._alphabet) + symbols
            edge_idx = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges[edge_idx] == edge_keys
            next_states[pending[has_edge]] = edge_idx[has_edge] + 1
            retry = np.flatnonzero(~has_edge & (states > 0))
            pending = pending[retry]
            states = self._fallback[states[retry]]
            symbols = symbols[retry]
        return next_states

    def _scan(self, words: Words) -> np.ndarray:
        """Return the automaton state after each word.

        Out-of-vocabulary words reset the state to the root, so the runs between them are
        independent. A state depends on at most ``window`` words, so a chunk that starts mid-run
        only needs to overlap the preceding ``window - 1`` words.
        """
        states = np.zeros(len(words), np.int32)
        if not len(self._alphabet):
            return states
        hashes = words.hashes()
        symbols = np.searchsorted(self._alphabet[:-1], hashes)
        in_vocab_idx = np.flatnonzero(self._alphabet[symbols] == hashes)
        is_start = run_starts(
            in_vocab_idx - np.arange(len(in_vocab_idx)), words.owners[in_vocab_idx]
        )
        run_start = in_vocab_idx[is_start]
        run_end = in_vocab_idx[np.roll(is_start, -1)] + 1

        run_idx, chunk_idx = expand_runs(-((run_start - run_end) // _LANE_WORDS))
        chunk_start = run_start[run_idx] + chunk_idx * _LANE_WORDS
        end = np.minimum(chunk_start + _LANE_WORDS, run_end[run_idx])
        position = np.maximum(chunk_start - self._window + 1, run_start[run_idx])
        state = np.zeros(len(position), np.int32)
        while len(position):
            state = self._step(state, symbols[position])
            np.maximum.at(states, position, state)
            active = np.flatnonzero(position + 1 < end)
            position = position[active] + 1
            end = end[active]
            state = state[active]
        return states
