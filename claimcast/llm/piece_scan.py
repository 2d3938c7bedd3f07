"""The three steps of the max-plus scan over the chunks of a very large text.

A chunk's transfer matrix holds the best score from each entry state to each exit state. Max-plus
products of these matrices are associative, so a tree reduction determines the state at every chunk
boundary, after which each chunk is backtracked independently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from claimcast.llm.piece_lattice import (
    SENTINEL,
    Lattice,
    encode_texts,
    get_state_overhang,
    get_state_piece,
)
from claimcast.llm.piece_vocabulary import PieceVocabulary


class ChunkBatch:
    """A batch of chunks, each the byte range ``begin`` to ``end`` of a ``window`` that includes surrounding context.

    All paths agree on a chunk's body, between its first and last word boundary, so the body only adds a
    constant to the whole transfer matrix. It is replaced with a sentinel until the chunk is backtracked.
    """

    def __init__(self, vocabulary: PieceVocabulary, chunks: pa.StructArray):
        self._vocabulary = vocabulary
        self._bodies, spans, text = [], [], bytearray()
        for chunk in chunks.to_pylist():
            window = chunk["window"]
            begin = chunk["begin"]
            end = chunk["end"]
            boundaries = begin + np.flatnonzero(
                vocabulary.cuts(np.frombuffer(window, np.uint8))[begin:end]
            )
            body_start, body_end = (
                (boundaries[0], boundaries[-1]) if len(boundaries) else (begin, begin)
            )
            collapsed = (
                window[:body_start]
                + SENTINEL * bool(body_start < body_end)
                + window[body_end:]
            )
            self._bodies.append(window[body_start:body_end])
            spans.append(
                len(text)
                + np.array([begin, body_start, end + len(collapsed) - len(window)])
            )
            text += collapsed + SENTINEL
        self._begins, self._body_offsets, self._ends = np.transpose(spans)
        self._lattice = Lattice(vocabulary, np.frombuffer(text, np.uint8))

    def transfer_matrices(self) -> list[dict]:
        """Return each chunk's ``entries``, ``exits`` and the ``scores`` between them in row-major order."""
        entries = [self._lattice.states(begin) for begin in self._begins]
        exits = [self._lattice.states(end).tolist() for end in self._ends]
        matrices = [
            np.full((len(rows), len(columns)), -np.inf)
            for rows, columns in zip(entries, exits)
        ]
        rows = [row for matrix in matrices for row in matrix]
        chunk_idx = np.repeat(np.arange(len(entries)), list(map(len, entries)))
        search_args = (
            self._begins[chunk_idx],
            self._ends[chunk_idx],
            np.concatenate(entries),
        )
        for row, state, score in self._lattice.exits(*search_args):
            rows[row][exits[chunk_idx[row]].index(state)] = score
        return [
            {"entries": a, "exits": b, "scores": m.ravel()}
            for a, b, m in zip(entries, exits, matrices)
        ]

    def trace_back(self, entries: np.ndarray, exits: np.ndarray) -> list[np.ndarray]:
        """Return the ids of the pieces that begin in each chunk, given its entry and exit states."""
        paths = self._lattice.paths(self._begins, self._ends, entries, exits)
        bodies = encode_texts(self._vocabulary, pa.array(self._bodies, pa.binary()))
        bytes_before_body = (
            self._body_offsets - self._begins - get_state_overhang(entries)
        )
        ids_per_chunk = []
        for path, exit_piece, body, body_offset in zip(
            paths, get_state_piece(exits), bodies, bytes_before_body
        ):
            ids = np.append(path.values, np.int32(exit_piece))
            if len(body):
                sentinel_idx = np.searchsorted(
                    np.cumsum(self._vocabulary.lengths[ids]), body_offset, side="right"
                )
                ids = np.concatenate(
                    [ids[:sentinel_idx], body.values, ids[sentinel_idx + 1 :]]
                )
            ids_per_chunk.append(ids)
        return ids_per_chunk


def resolve_boundary_states(transfers: Sequence[dict]) -> list[int]:
    """Return the best path's state at every chunk boundary, including both ends. ``transfers`` must be in order."""
    levels = [
        [
            np.reshape(chunk["scores"], (len(chunk["entries"]), -1))
            for chunk in transfers
        ]
    ]
    while len(level := levels[-1]) > 1:
        products = [
            (a[:, :, None] + b).max(axis=1) for a, b in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])

    # Each end of the text has a single sentinel state. Descend the tree, choosing the best state at each midpoint.
    state_indices = [0, 0]
    for level in reversed(levels[:-1]):
        next_indices = [0]
        for pair, (entry_idx, exit_idx) in enumerate(
            zip(state_indices, state_indices[1:])
        ):
            if 2 * pair + 1 < len(level):
                next_indices.append(
                    int(
                        np.argmax(
                            level[2 * pair][entry_idx]
                            + level[2 * pair + 1][:, exit_idx]
                        )
                    )
                )
            next_indices.append(exit_idx)
        state_indices = next_indices
    return [
        transfers[0]["entries"][0],
        *(chunk["exits"][i] for chunk, i in zip(transfers, state_indices[1:])),
    ]
