"""A trained SentencePiece vocabulary, stored as arrays for lattice searches."""

import os
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

# SentencePiece's space marker, and the text it emits when decoding the unknown id.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_DEFAULT_MODEL = "piece_bpe_32k.model"
_PAIR_CACHE_SIZE = 2_000_003


class PieceVocabulary:
    """Pieces with their ids and scores, plus byte fallback pieces for input that no other piece covers.

    A unigram model encodes a text as the pieces with the highest total score. A BPE model (``merges``)
    repeatedly merges the highest-scoring adjacent pair, which gives the unique segmentation in which
    every two adjacent pieces are also the encoding of their own text. Both therefore reduce to a best
    path through the piece lattice, once ``may_follow`` has excluded the transitions that BPE forbids.

    ``pieces`` maps each regular piece, with literal spaces, to its id. ``prefix`` is prepended to a text.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        unknown_id: int,
        merges: bool,
        prefix: str = " ",
    ):
        self.scores = np.array(scores, np.float64)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = unknown_id
        self.merges = merges
        self.prefix = prefix
        texts = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        texts |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        texts[unknown_id] = UNKNOWN_TEXT.encode()
        self.texts = pa.array(
            [texts.get(piece_id, b"") for piece_id in range(len(scores))],
            pa.large_binary(),
        )
        self.lengths = np.array(
            [len(texts.get(piece_id, b"")) for piece_id in range(len(scores))]
        )
        self.is_character = np.zeros(len(scores), bool)
        self.is_character[
            [piece_id for piece, piece_id in pieces.items() if len(piece) == 1]
        ] = True
        self._build_trie(self._record_merges(pieces, scores) if merges else pieces)

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceVocabulary":
        """Load a model file on the submitting machine, defaulting to the 32k model in ``TOKENIZER_DIR``.

        The model must be lossless, with byte fallback and no normalisation. User-defined symbols get
        no special treatment.
        """
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "Ａ  ﬁ\t"
        prefix, unchanged, _ = (
            model.normalize(probe).replace(SPACE_MARK, " ").partition(probe)
        )
        if not unchanged or not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} normalises text or lacks byte fallback.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        return cls(
            pieces,
            model.get_score(list(ids)),
            byte_ids,
            model.unk_id(),
            _is_bpe(model),
            prefix,
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte. The root is 0; a result of 0 means that no piece has that prefix."""
        return self._branches.get_indexer(nodes * 256 + next_bytes) + 1

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets in ``data``, including its end, that no piece can cross."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_boundary

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can directly follow its ``left`` piece in an encoding."""
        if not self.merges:
            return np.ones(len(left), bool)
        keys = self._pair(left.astype(np.int64), right)
        slots = keys % _PAIR_CACHE_SIZE
        cached = self._remembered[slots]
        miss = np.flatnonzero(cached >> 1 != keys)
        if len(miss):
            cached[miss] = self._remembered[slots[miss]] = keys[
                miss
            ] << 1 | self._stay_apart(left[miss], right[miss])
        return (cached & 1).astype(bool)

    @cached_property
    def _remembered(self) -> np.ndarray:
        """A fixed-size cache for ``may_follow``. Each slot holds a pair key, with the result in the lowest bit."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _pair(self, left, right):
        return left * len(self.scores) + right

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' BPE merges and return True where no merge across their boundary takes priority."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_stage[left]
        right = self._first_stage[right]
        while len(pending):
            boundary_pair = self._pair(
                self._last_symbol[left], self._first_symbol[right]
            )
            boundary_score = self._merge_scores[
                self._mergeable.get_indexer(boundary_pair)
            ]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # Ties go to the leftmost merge.
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[merges_across]] = False
            active = ~merges_across & np.isfinite(np.maximum(left_score, right_score))
            left_first = left_score >= right_score
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return is_valid

    def _record_merges(
        self, pieces: Mapping[str, int], scores: Sequence[float]
    ) -> dict[str, int]:
        """Record the BPE merge sequence for each piece, and return the pieces that merging can produce."""
        stages = [[(piece_id, piece_id, -np.inf)] for piece_id in range(len(scores))]
        reachable, merge_scores = {}, {}
        for piece, piece_id in pieces.items():
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    merge_scores[
                        self._pair(pieces[piece[:split]], pieces[piece[split:]])
                    ] = scores[piece_id]
            symbols = (
                list(piece) if all(character in pieces for character in piece) else []
            )
            while candidates := [
                (scores[pieces[a + b]], -i)
                for i, (a, b) in enumerate(pairwise(symbols))
                if a + b in pieces
            ]:
                score, neg_idx = max(candidates)
                stages[piece_id].insert(
                    -1, (pieces[symbols[0]], pieces[symbols[-1]], score)
                )
                symbols[-neg_idx : 2 - neg_idx] = [
                    symbols[-neg_idx] + symbols[1 - neg_idx]
                ]
            if len(symbols) == 1:
                reachable[piece] = piece_id
        self._first_stage = np.cumsum([0, *map(len, stages)])
        columns = zip(*(stage for piece_stages in stages for stage in piece_stages))
        self._first_symbol, self._last_symbol, self._next_score = map(np.array, columns)
        self._mergeable = pd.Index(list(merge_scores), np.int64)
        self._merge_scores = np.array([*merge_scores.values(), -np.inf])
        return reachable

    def _build_trie(self, pieces: Mapping[str, int]) -> None:
        branches, terminals = {}, {}
        separable = np.ones((256, 256), bool)
        for piece, piece_id in pieces.items():
            node = 0
            for byte in piece.encode():
                node = branches.setdefault(node * 256 + byte, len(branches) + 1)
            terminals[node] = piece_id
            for byte_pair in pairwise(piece.encode()):
                separable[byte_pair] = False
        self._branches, self._separable = (
            pd.Index(list(branches), np.int64),
            separable.ravel(),
        )
        self.piece_of_node = np.array(
            [terminals.get(node, -1) for node in range(len(branches) + 1)], np.int32
        )


def _is_bpe(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a BPE model. The processor does not expose its algorithm, but only unigram supports n-best encoding."""
    try:
        return not model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
