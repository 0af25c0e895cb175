"""Load the vocabulary of a SentencePiece BPE model and determine which tokens can be adjacent.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding
of that pair's own text (Berglund and van der Merwe, 2023). This makes BPE a finite-state process.
"""

import struct
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np

from millwright.llm.arrays import concat_ranges

SPACE_MARKER = "▁"

# Field numbers and enum values of the SentencePiece model format.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE, _NORMAL, _USER_DEFINED, _UNUSED = 2, 1, 4, 5


class Vocabulary:
    """A BPE vocabulary. ``tokens`` holds the inputs and outputs of merges, sorted so shared prefixes are contiguous.

    ``priorities`` maps each piece to the rank of the merge that produces it; lower ranks merge first.
    An out-of-vocabulary character falls back to one token per byte.
    """

    def __init__(self, priorities: dict[str, float], dummy_prefix: bool = True) -> None:
        self.priorities = priorities
        self.dummy_prefix = dummy_prefix
        merged_pieces = [piece for piece in priorities if len(piece) > 1]
        self.alphabet = sorted(set("".join(merged_pieces)))
        stages = {
            piece: self._stages(piece) for piece in [*self.alphabet, *merged_pieces]
        }
        self.tokens = sorted(piece for piece in stages if stages[piece][-1][0] == piece)
        token_ids = {token: index for index, token in enumerate(self.tokens)}

        self.with_prefix: dict[str, tuple[int, int]] = {}
        self._joins = defaultdict(list)
        self._right_ends, left_ends = [], []
        for index, token in enumerate(self.tokens):
            for split_pos in range(len(token) + 1):
                prefix = token[:split_pos]
                suffix = token[split_pos:]
                self.with_prefix[prefix] = (
                    self.with_prefix.get(prefix, (index,))[0],
                    index + 1,
                )
                if prefix in token_ids and suffix in token_ids:
                    self._joins[token_ids[prefix]].append(
                        (token_ids[suffix], priorities[token])
                    )
            self._right_ends.append(
                [
                    (token_ids[last], max_rank, next_rank)
                    for _, last, max_rank, next_rank in stages[token]
                ]
            )
            left_ends += [
                (token_ids[first], index, max_rank, next_rank)
                for first, _, max_rank, next_rank in stages[token]
            ]
        self._left_ends = np.array(sorted(left_ends)).reshape(-1, 4).T.copy()
        self._left_offsets = np.searchsorted(
            self._left_ends[0], np.arange(len(self.tokens) + 1)
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a model file, rejecting models that normalise text, lack byte fallback or have user-defined pieces."""
        sections = defaultdict(list)
        for field_number, payload in _iter_protobuf_fields(Path(path).read_bytes()):
            sections[field_number].append(dict(_iter_protobuf_fields(payload)))
        trainer = sections[_TRAINER][0]
        normaliser = sections[_NORMALISER][0]
        requirements = {
            "the BPE model type": trainer.get(_MODEL_TYPE) == _BPE,
            "byte fallback": trainer.get(_BYTE_FALLBACK),
            "spaces as prefixes": not trainer.get(_SPACE_AS_SUFFIX)
            and normaliser.get(_ESCAPE_SPACES, 1),
            "no normalisation": not normaliser.get(_CHARACTER_MAP)
            and not normaliser.get(_SQUEEZE_SPACES, 1),
            "no user-defined pieces": all(
                p.get(_KIND) not in (_USER_DEFINED, _UNUSED) for p in sections[_PIECE]
            ),
        }
        if missing := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{path} can't be compiled: that needs {', '.join(missing)}"
            )
        normal_pieces = (
            piece for piece in sections[_PIECE] if piece.get(_KIND, _NORMAL) == _NORMAL
        )
        priorities = {
            piece[_TEXT].decode(): -piece.get(_SCORE, 0.0) for piece in normal_pieces
        }
        return cls(priorities, bool(normaliser.get(_DUMMY_PREFIX, 1)))

    def cost(self, piece: str) -> int:
        """Return the token count of a fully merged piece or a single character."""
        return 1 if piece in self.priorities else len(piece.encode())

    def followers(self, token_id: int) -> int:
        """Return a bitmask of the tokens that can follow ``token_id``.

        Two adjacent tokens go through the same merges as they do in isolation, interleaved by rank. The pair is
        invalid if, at any stage, a merge across their boundary would apply before either token's next merge.
        """
        allowed = np.ones(len(self.tokens), bool)
        for right_end, max_rank, next_rank in self._right_ends[token_id]:
            boundary_merges = [
                merge
                for merge in self._joins.get(right_end, ())
                if merge[1] < next_rank
            ]
            if boundary_merges:
                left_ends, merge_ranks = map(np.array, zip(*boundary_merges))
                starts = self._left_offsets[left_ends]
                sizes = self._left_offsets[left_ends + 1] - starts
                other_ids, other_max_rank, other_next_rank = self._left_ends[1:].take(
                    concat_ranges(starts, sizes), axis=1
                )
                stages_overlap = (other_max_rank < max(max_rank, next_rank)) & (
                    max_rank <= np.maximum(other_max_rank, other_next_rank)
                )
                allowed[
                    other_ids[
                        stages_overlap
                        & (np.repeat(merge_ranks, sizes) <= other_next_rank)
                    ].astype(np.int64)
                ] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def _stages(self, text: str) -> list[tuple[str, str, float, float]]:
        """Run BPE on ``text`` and return (first symbol, last symbol, max rank so far, next merge rank) per stage."""
        symbols = list(text)
        max_rank = -np.inf
        stages = []
        while True:
            merges = (
                (self.priorities.get(a + b, np.inf), pos)
                for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
            )
            next_rank, pos = min(merges, default=(np.inf, 0))
            stages.append((symbols[0], symbols[-1], max_rank, next_rank))
            if next_rank == np.inf:
                return stages
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            max_rank = max(max_rank, next_rank)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Supports varints, 32-bit floats and byte strings."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            size = read_varint() if wire_type == 2 else 4
            payload, pos = message[pos : pos + size], pos + size
            yield field_number, (
                payload if wire_type == 2 else struct.unpack("<f", payload)[0]
            )
        else:
            raise ValueError("This is not a SentencePiece model")
