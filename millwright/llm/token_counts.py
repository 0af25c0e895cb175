"""Count BPE tokens with a finite-state transducer that runs data-parallel over chunks (Mytkowicz et al., 2014)."""

import sys
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.arrays import lengths_to_offsets
from millwright.llm.pieces import SPACE_MARKER, Vocabulary
from millwright.llm.tasks import Columns, column, with_computed_columns
from millwright.llm.texts import Texts

_START_STATE = 0

# Symbol 0 pads a text's last chunk. Symbols 1 to 4 are characters that never merge; the symbol is their token count.
_PADDING, _FIRST_LETTER = "\ud800", 5

# A transition is packed into one integer: the next state, then 8 low bits holding the emitted count plus this bias.
_BIAS = 128

# Number of characters read before a chunk to predict its entry state.
_WARMUP_LENGTH = 24

# Below this many chunks, a scalar loop is faster than the vectorised one.
_MIN_LANES = 32

# A partial token is (prefix, bitmask of candidate tokens, token count before it relative to the current
# count). A state is (last token of the text so far, all partial tokens).
PartialToken = tuple[str, int, int]
State = tuple[int | None, tuple[PartialToken, ...]]


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column with each document's token count.

    The count matches encoding the whole text with the SentencePiece BPE model at ``model_path`` (a local
    file), without BOS and EOS tokens. Strings such as ``<s>`` are treated as ordinary text. Null or empty
    texts have zero tokens. Only the vocabulary is broadcast, and there is no shuffle.
    """
    transducer = docs.sparkSession.sparkContext.broadcast(
        Transducer(Vocabulary.load(model_path))
    )

    def count_batch(values: pa.Array) -> Columns:
        texts = Texts.of(values)
        return {
            "n_tokens": transducer.value.count(
                [texts.text(row) for row in range(len(values))]
            )
        }

    return with_computed_columns(
        docs, count_batch, "n_tokens long", column(text_column)
    )


class Transducer:
    """A deterministic transducer whose transitions emit the change in token count for each character.

    The change can be negative when a character merges several tokens into one. A corpus visits only a
    small part of the state space, so each worker compiles transitions lazily on first use, and resets
    its cache between batches once it holds more than ``max_states`` states.
    """

    def __init__(
        self, vocabulary: Vocabulary, chunk_length: int = 256, max_states: int = 1 << 16
    ) -> None:
        self._vocabulary = vocabulary
        self._chunk_length = chunk_length
        self._max_states = max_states
        self._width = _FIRST_LETTER + len(vocabulary.alphabet)
        self._states: list[State] = []

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each text.

        Each chunk maps its possible entry states to an exit state and a count. Map composition is associative,
        so a pointer-jumping scan takes a logarithmic number of steps, each doubling the chunks a map covers.
        """
        if not 0 < len(self._states) <= self._max_states:
            self._start_afresh()
        chunks, offsets = self._chunks(texts)
        counts, successors = self._state_maps(chunks, offsets)
        while (active := np.flatnonzero(successors >= 0)).size:
            counts[active] += counts[successors[active]]
            successors[active] = successors[successors[active]]
        return counts[offsets[:-1]]

    def _chunks(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of symbols per chunk, and each text's chunk offset. Every text has at least one chunk."""
        prefix = " " * self._vocabulary.dummy_prefix
        strings = [
            prefix + text.decode(errors="surrogateescape") if text else _PADDING
            for text in texts
        ]
        sizes = [-(-len(string) // self._chunk_length) for string in strings]
        padded = "".join(
            string.ljust(size * self._chunk_length, _PADDING)
            for string, size in zip(strings, sizes)
        )
        code_points = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4")
        return self._symbols[code_points].reshape(
            -1, self._chunk_length
        ), lengths_to_offsets(sizes)

    def _state_maps(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each map entry's count and its successor entry in the next chunk's map (-1 if there is none).

        Entry ``i`` runs chunk ``i`` speculatively from a predicted state. States converge quickly, so mispredictions
        are rare. Exit states missing from the next chunk's map are added to it until all are covered.
        """
        is_first = np.zeros(len(chunks) + 1, bool)
        is_first[offsets] = True
        chunk_ids = np.arange(len(chunks))
        predicted_states, _ = self._run(
            chunks[chunk_ids - 1, -_WARMUP_LENGTH:],
            np.full(len(chunk_ids), _START_STATE),
        )
        predicted_states[is_first[:-1]] = _START_STATE

        counts = []
        successors = []
        extra_entries = {}
        entry_states = predicted_states
        while len(chunk_ids):
            exit_states, emitted = self._run(chunks[chunk_ids], entry_states)
            next_entries = np.where(is_first[chunk_ids + 1], -1, chunk_ids + 1)
            missing = []
            for entry in np.flatnonzero(
                (next_entries >= 0) & (exit_states != predicted_states[next_entries])
            ):
                key = (int(next_entries[entry]), int(exit_states[entry]))
                if key not in extra_entries:
                    extra_entries[key] = len(chunks) + len(extra_entries)
                    missing.append(key)
                next_entries[entry] = extra_entries[key]
            counts.append(emitted)
            successors.append(next_entries)
            chunk_ids, entry_states = np.array(missing, np.int64).reshape(-1, 2).T
        return np.concatenate(counts), np.concatenate(successors)

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the exit states and emitted counts."""
        if len(chunks) < _MIN_LANES:
            return tuple(
                np.array(
                    [
                        self._run_one(*lane)
                        for lane in zip(chunks.tolist(), states.tolist())
                    ]
                ).T
            )
        emitted = np.full(len(chunks), -_BIAS * chunks.shape[1])
        for symbols in np.ascontiguousarray(chunks.T):
            cells = states * self._width + symbols
            transitions = self._table[cells]
            if not transitions.all():
                for cell in set(cells[transitions == 0].tolist()):
                    self._compile(cell)
                transitions = self._table[cells]
            emitted += transitions & 0xFF
            states = (transitions >> 8).astype(np.int64)
        return states, emitted

    def _run_one(self, symbols: list[int], state: int) -> tuple[int, int]:
        emitted = 0
        for symbol in symbols:
            cell = state * self._width + symbol
            state, biased_count = divmod(
                self._table.item(cell) or self._compile(cell), 256
            )
            emitted += biased_count - _BIAS
        return state, emitted

    def _compile(self, cell: int) -> int:
        state_id, symbol = divmod(cell, self._width)
        if symbol < _FIRST_LETTER:
            target = _START_STATE if symbol else state_id
            emitted = symbol
        else:
            state, emitted = self._step(
                self._states[state_id],
                self._vocabulary.alphabet[symbol - _FIRST_LETTER],
            )
            target = self._numbers.setdefault(state, len(self._states))
            if target == len(self._states):
                self._states.append(state)
                if len(self._states) * self._width > len(self._table):
                    self._table.resize(
                        (len(self._states) + 4096) * self._width, refcheck=False
                    )
        self._table[cell] = transition = target << 8 | emitted + _BIAS
        return transition

    def _step(self, state: State, character: str) -> tuple[State, int]:
        """Extend every partial token and start a new one. Exactly one completes, becoming the text's last token."""
        vocabulary, (last_token, partial_tokens) = self._vocabulary, state
        if last_token not in self._followers:
            self._followers[last_token] = vocabulary.followers(last_token)
        extended = []
        for prefix, mask, base_count in (
            *partial_tokens,
            ("", self._followers[last_token], 0),
        ):
            next_prefix = prefix + character
            if next_prefix in vocabulary.with_prefix:
                start, end = vocabulary.with_prefix[next_prefix]
                mask = (
                    mask >> start - vocabulary.with_prefix[prefix][0]
                    & (1 << end - start) - 1
                )
                if mask & 1 and vocabulary.tokens[start] == next_prefix:
                    last_token, emitted, mask = (
                        start,
                        base_count + vocabulary.cost(next_prefix),
                        mask - 1,
                    )
                if mask:
                    extended.append((sys.intern(next_prefix), mask, base_count))
        return (
            last_token,
            tuple(
                (prefix, mask, base_count - emitted)
                for prefix, mask, base_count in extended
            ),
        ), emitted

    def _start_afresh(self) -> None:
        self._states = [(None, ())]
        self._numbers = {self._states[_START_STATE]: _START_STATE}
        self._followers = {None: (1 << len(self._vocabulary.tokens)) - 1}
        self._table = np.zeros(self._width, np.uint32)

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Lookup table from code point to symbol. Invalid UTF-8 bytes are treated as the replacement character."""
        symbols = np.repeat(
            np.arange(1, 5, dtype=np.uint16),
            np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1]),
        )
        symbols[
            [ord(piece) for piece in self._vocabulary.priorities if len(piece) == 1]
        ] = 1
        symbols[list(map(ord, self._vocabulary.alphabet))] = np.arange(
            _FIRST_LETTER, self._width
        )
        symbols[ord(" ")] = symbols[ord(SPACE_MARKER)]
        symbols[0xDC80:0xDD00] = symbols[0xFFFD]
        symbols[ord(_PADDING)] = 0
        return symbols
