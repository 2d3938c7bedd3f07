"""Viterbi search over the piece lattice, vectorised across many spans of text.

A *state* describes how a path crosses a boundary: which piece covers the last byte before it, and how
many bytes that piece extends past it (its overhang). Paths run from an entry state to an exit state.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimcast.llm.piece_vocabulary import PieceVocabulary

# A byte that never occurs in UTF-8. No piece crosses it, so all paths have the same state there.
SENTINEL = b"\xff"

_OVERHANG_RADIX = 1 << 16
_CELLS_PER_SEARCH = 1 << 22
_BYTES_PER_LATTICE = 1 << 18


class Lattice:
    """All occurrences of vocabulary pieces in ``text``, which must end with ``SENTINEL``."""

    def __init__(self, vocabulary: PieceVocabulary, text: np.ndarray):
        self._vocabulary = vocabulary
        matches, covered = [], np.zeros(len(text), bool)
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        while len(starts):
            nodes = vocabulary.step(nodes, text[starts + len(matches)])
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = vocabulary.piece_of_node[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((starts[terminal], pieces[terminal]))
            char_starts = starts[terminal[vocabulary.is_character[pieces[terminal]]]]
            covered[char_starts[:, None] + np.arange(len(matches))] = True
        matches.append((np.flatnonzero(~covered), vocabulary.byte_ids[text[~covered]]))
        starts, pieces = map(np.concatenate, zip(*matches))
        order = np.argsort(starts, kind="stable")
        self._starts = starts[order]
        self._pieces = pieces[order]
        self._first_at = _offsets(np.bincount(starts, minlength=len(text)))

    def states(self, boundary: int) -> np.ndarray:
        """Return the sorted states in which a path can cross the boundary before this byte offset."""
        min_start = max(0, boundary - self._vocabulary.lengths.max())
        candidates = slice(self._first_at[min_start], self._first_at[boundary])
        pieces = self._pieces[candidates]
        overhangs = (
            self._starts[candidates] + self._vocabulary.lengths[pieces] - boundary
        )
        return np.sort(_encode_state(pieces, overhangs)[overhangs >= 0])

    def exits(
        self, begins: np.ndarray, ends: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(span index, exit state, best score)`` for each exit reachable from a span's entry state."""
        for batch in slice_by_size(ends - begins, _CELLS_PER_SEARCH):
            for spans, states, scores in self._search(
                begins[batch], ends[batch], entries[batch]
            )[2]:
                yield from zip(
                    (spans + batch.start).tolist(), states.tolist(), scores.tolist()
                )

    def paths(
        self,
        begins: np.ndarray,
        ends: np.ndarray,
        entries: np.ndarray,
        exits: np.ndarray,
    ) -> pa.Array:
        """Return the piece ids on each span's best path, excluding the entry and exit pieces."""
        cell_offsets, last_piece, _ = self._search(begins, ends, entries)
        lengths = self._vocabulary.lengths
        on_path = np.zeros(len(last_piece), bool)
        starts = cell_offsets[:-1]
        cells = (
            cell_offsets[1:]
            + get_state_overhang(exits)
            - lengths[get_state_piece(exits)]
        )
        while len(active := np.flatnonzero(cells > starts)):
            starts, cells = starts[active], cells[active]
            on_path[cells] = True
            cells = cells - lengths[last_piece[cells]]
        return pa.LargeListArray.from_arrays(
            _offsets(on_path)[cell_offsets], last_piece[on_path]
        )

    def _search(
        self, begins: np.ndarray, ends: np.ndarray, entries: np.ndarray
    ) -> tuple:
        """Run the Viterbi forward pass, advancing every span by one byte (one cell of the score table) per step."""
        vocabulary = self._vocabulary
        begins = begins + get_state_overhang(entries)
        sizes = ends - begins
        cell_offsets = _offsets(sizes)
        best_scores = np.full(cell_offsets[-1], -np.inf)
        last_piece = np.zeros(cell_offsets[-1], np.int32)
        best_scores[cell_offsets[:-1]], last_piece[cell_offsets[:-1]] = (
            0,
            get_state_piece(entries),
        )
        active, exits = np.arange(len(sizes)), []
        for step in range(sizes.max(initial=0)):
            active = active[sizes[active] > step]
            reachable = active[best_scores[cell_offsets[active] + step] > -np.inf]
            low = self._first_at[begins[reachable] + step]
            high = self._first_at[begins[reachable] + step + 1]
            counts = high - low
            spans = np.repeat(reachable, counts)
            pieces = self._pieces[
                np.repeat(high - np.cumsum(counts), counts) + np.arange(len(spans))
            ]
            allowed = np.flatnonzero(
                vocabulary.may_follow(last_piece[cell_offsets[spans] + step], pieces)
            )
            spans, pieces = spans[allowed], pieces[allowed]
            cells = cell_offsets[spans] + step
            scores = best_scores[cells] + vocabulary.scores[pieces]
            targets = cells + vocabulary.lengths[pieces]
            overhangs = targets - cell_offsets[spans + 1]
            exiting = np.flatnonzero(overhangs >= 0)
            interior = np.flatnonzero(overhangs < 0)
            exits.append(
                (
                    spans[exiting],
                    _encode_state(pieces[exiting], overhangs[exiting]),
                    scores[exiting],
                )
            )
            improved = interior[scores[interior] > best_scores[targets[interior]]]
            best_scores[targets[improved]], last_piece[targets[improved]] = (
                scores[improved],
                pieces[improved],
            )
        return cell_offsets, last_piece, exits


def encode_texts(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
    """Encode each binary text as the piece ids on its best path between sentinels.

    Texts are split into words at boundaries that no piece can cross, and each distinct word is searched once.
    """
    data, offsets = _bytes_and_offsets(texts)
    is_boundary = vocabulary.cuts(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _to_binary_array(data, word_offsets).dictionary_encode()
    word_bytes, bounds = _bytes_and_offsets(words.dictionary)
    delimited = np.insert(word_bytes, bounds[1:], SENTINEL[0])
    bounds = bounds + np.arange(len(bounds))
    paths = [pa.array([], pa.large_list(pa.int32()))]
    for batch in slice_by_size(np.diff(bounds), _BYTES_PER_LATTICE):
        low = bounds[batch.start]
        high = bounds[batch.stop]
        sentinel_states = _encode_state(
            np.full(batch.stop - batch.start, vocabulary.byte_ids[SENTINEL[0]]), 0
        )
        lattice = Lattice(vocabulary, delimited[low:high])
        paths.append(
            lattice.paths(
                bounds[batch] - low,
                bounds[1:][batch] - low,
                sentinel_states,
                sentinel_states,
            )
        )
    word_paths = pa.concat_arrays(paths).take(words.indices)
    token_offsets = word_paths.offsets.to_numpy()[
        np.searchsorted(word_offsets, offsets)
    ]
    return pa.ListArray.from_arrays(
        token_offsets, word_paths.values, mask=texts.is_null()
    )


def decode_ids(vocabulary: PieceVocabulary, token_ids: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes, treating null and out-of-vocabulary ids as the unknown token."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.texts)), ids, vocabulary.unknown_id
    )
    data, offsets = _bytes_and_offsets(vocabulary.texts.take(valid_ids))
    token_offsets = _offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        token_ids.is_valid(), _to_binary_array(data, offsets[token_offsets]), None
    )


def get_state_piece(states):
    """Return the id of the piece that covers the last byte before each state's boundary."""
    return states // _OVERHANG_RADIX


def get_state_overhang(states):
    """Return the number of bytes that each state's piece extends past the boundary."""
    return states % _OVERHANG_RADIX


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is at most ``target_size``."""
    starts = np.flatnonzero(np.diff(_offsets(sizes)[:-1] // target_size, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def _encode_state(pieces: np.ndarray, overhangs) -> np.ndarray:
    return pieces.astype(np.int64) * _OVERHANG_RADIX + overhangs


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
