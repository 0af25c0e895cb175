"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985 and 1987)."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd

from millwright.llm.arrays import segment_ids, reduce_segments, concat_ranges
from millwright.llm.texts import Words

_ROOT = 0

# An item window found in a text: (end position, window length, names of the items that contain it).
Occurrence = tuple[int, int, set[str]]


class SuffixAutomaton:
    """Matches any contiguous word sequence of any item, using space linear in the total item length.

    A state represents the sequences that share the same end positions. ``lengths`` holds the length of each
    state's longest sequence, and ``links`` its suffix link: the state of the longest suffix that also ends
    elsewhere. Each item window is stored on its state, so matching finds windows by following suffix links.
    """

    def __init__(
        self, names: Sequence[str], words: Words, window_length: Callable[[int], int]
    ) -> None:
        symbols, hashes = pd.factorize(words.hashes)
        self.vocabulary = pd.Index(hashes)
        self.word_pairs = pd.Index(pd.unique(self._pairs(symbols, words.offsets)[1]))
        items = [item.tolist() for item in np.split(symbols, words.offsets[1:-1])]
        edges, lengths, links = _states(items)
        self.lengths = array("i", lengths)
        self.links = array("i", links)
        self.first_edge = array("i", accumulate(map(len, edges), initial=0))
        self.symbols = array(
            "i", (symbol for out_edges in edges for symbol in sorted(out_edges))
        )
        self.targets = array(
            "i",
            (out_edges[symbol] for out_edges in edges for symbol in sorted(out_edges)),
        )

        self.windows: dict[int, dict[int, set[str]]] = defaultdict(dict)
        self.in_tiny_window = np.zeros(len(hashes) + 1, bool)
        for name, item in zip(names, items):
            width, state = window_length(len(item)), _ROOT
            self.in_tiny_window[item] |= width < 3
            for prefix_length, symbol in enumerate(item, 1):
                state = edges[state][symbol]
                if prefix_length >= width:
                    while lengths[links[state]] >= width:
                        state = links[state]
                    self.windows[state].setdefault(width, set()).add(name)

        # For each state, the first state with windows on its suffix-link path to the root.
        self.nearest_window = array("i", [_ROOT]) * len(edges)
        for state in sorted(range(1, len(edges)), key=lengths.__getitem__):
            self.nearest_window[state] = (
                state if state in self.windows else self.nearest_window[links[state]]
            )

    def match(self, words: Words) -> tuple[np.ndarray, list[Occurrence]]:
        """Return the length of the longest match ending at each word, and all window occurrences.

        A match cannot span a bigram that is absent from every item, and most bigrams are. A vectorised
        prefilter finds them for the whole batch, so only the segments between them are scanned word by word.
        """
        symbols = self.vocabulary.get_indexer(words.hashes)
        positions, bigrams = self._pairs(symbols, words.offsets)
        continues = np.zeros(len(symbols) + 1, bool)
        continues[positions] = self.word_pairs.get_indexer(bigrams) >= 0
        match_lengths = (symbols >= 0) + continues[:-1].astype(np.int64)

        segment_offsets = np.flatnonzero(~continues)
        sizes = np.diff(segment_offsets)
        needs_scan = (sizes > 2) | reduce_segments(
            np.logical_or, self.in_tiny_window[symbols], segment_offsets
        )
        scan_positions = concat_ranges(
            segment_offsets[:-1][needs_scan], sizes[needs_scan]
        )
        lengths, occurrences = [], []
        steps = self._walk(
            symbols[scan_positions].tolist(), continues[scan_positions].tolist()
        )
        for pos, (state, length) in zip(scan_positions.tolist(), steps):
            lengths.append(length)
            while state := self.nearest_window[state]:
                occurrences += [
                    (pos + 1, *window)
                    for window in self.windows[state].items()
                    if window[0] <= length
                ]
                state = self.links[state]
        match_lengths[scan_positions] = lengths
        return match_lengths, occurrences

    def _walk(
        self, symbols: Iterable[int], continues: Iterable[bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and longest match length after each symbol. Every symbol must have an edge from the root."""
        first_edge = self.first_edge
        labels = self.symbols
        state = _ROOT
        length = 0
        for symbol, is_continuation in zip(symbols, continues):
            if not is_continuation:
                state, length = _ROOT, 0
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(labels, symbol, first_edge[state], end)
                if edge < end and labels[edge] == symbol:
                    break
                state = self.links[state]
                length = self.lengths[state]
            state, length = self.targets[edge], length + 1
            yield state, length

    def _pairs(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the second word's position and an integer key for each bigram of known words within a text."""
        text_ids = segment_ids(offsets)
        positions = (
            np.flatnonzero(
                (symbols[1:] >= 0)
                & (symbols[:-1] >= 0)
                & (text_ids[1:] == text_ids[:-1])
            )
            + 1
        )
        return (
            positions,
            symbols[positions - 1] * len(self.vocabulary) + symbols[positions],
        )


def _states(
    items: Iterable[list[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build the automaton online, one symbol at a time, and return each state's edges, length and suffix link."""
    edges, lengths, links = [{}], [0], [-1]

    def add_state(out_edges: dict[int, int], length: int, link: int) -> int:
        edges.append(out_edges)
        lengths.append(length)
        links.append(link)
        return len(edges) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return an edge's target, cloning it if it also represents sequences longer than those using this edge."""
        target = edges[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = add_state(
            dict(edges[target]), lengths[state] + 1, links[target]
        )
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = links[target]
            state = links[state]
        return links[target]

    for item in items:
        last = _ROOT
        for symbol in item:
            if symbol in edges[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state({}, lengths[last] + 1, _ROOT)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, symbol)
    return edges, lengths, links
