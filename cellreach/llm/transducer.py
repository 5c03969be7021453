"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids, in the tropical semiring.

The transducer is the composition of three parts:

- the normaliser, an unweighted cascade of the model's character map and its whitespace rules;
- the lexicon, a trie of the pieces that returns to its root on emitting one, with a higher-cost fallback arc per byte;
- for BPE models, an acceptor whose state is the previous piece. It assigns infinite cost to adjacent pieces that the
  model's merges would never produce (Berglund et al., "Constructing a BPE Tokenization DFA", 2024).

A unigram piece's weight is its negated score. BPE scores are merge ranks rather than costs, so BPE pieces have zero
weight and the acceptor leaves a unique shortest path. In both cases the shortest path matches the model's encoding.
"""

import functools
import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellreach.functions.batches import expand_ranges, lengths_to_offsets

SPACE_SYMBOL = "▁"

_INFINITE_COST = np.float32(np.inf)
_MEMO_BITS = 20
# The lockstep search runs one iteration per byte of its longest input, so inputs above this length are searched separately.
_MAX_LOCKSTEP_LENGTH = 1 << 15
_WINDOW_BYTES = 1 << 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ArcFunction = Callable[[np.ndarray], np.ndarray]


def _memoize(function: ArcFunction, dtype: type) -> ArcFunction:
    """Wrap a function of non-negative keys in a fixed-size, direct-mapped cache so that arcs are expanded lazily."""
    cached_keys = np.full(1 << _MEMO_BITS, -1, np.int64)
    cached_values = np.zeros(1 << _MEMO_BITS, dtype)

    def lookup(keys: np.ndarray) -> np.ndarray:
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _MEMO_BITS).view(
            np.int64
        )
        results, (misses,) = (
            cached_values[slots],
            (cached_keys[slots] != keys).nonzero(),
        )
        if len(misses):
            unique_keys, first, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            results[misses] = function(unique_keys)[inverse]
            cached_keys[slots[misses[first]]], cached_values[slots[misses[first]]] = (
                unique_keys,
                results[misses[first]],
            )
        return results

    return lookup


@dataclass(frozen=True)
class _SortedMap:
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: dict[int, float], default: np.generic) -> "_SortedMap":
        keys = sorted(entries)
        return cls(
            np.array([*keys, 2**62]),
            np.array([*map(entries.get, keys), default], default.dtype),
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return self.values[np.where(self.keys[indices] == keys, indices, -1)]


@dataclass(frozen=True)
class Normaliser:
    """Applies a longest-match character map to the spans matched by ``stretches``, then the regex ``rewrites``."""

    character_map: dict[str, str]
    stretches: re.Pattern | None
    rewrites: list[tuple[str, str]]

    @classmethod
    def compile(
        cls, character_map: dict[str, str], collapse_spaces: bool, prefix: str
    ) -> "Normaliser":
        """Build the normaliser. Its output, like the lexicon's pieces, uses plain spaces instead of ``SPACE_SYMBOL``."""
        rewrites = (
            [(f"^ +|[ {SPACE_SYMBOL}]+$", ""), (" +", " ")] if collapse_spaces else []
        )
        rewrites += [(SPACE_SYMBOL, " "), ("(?s)^.", prefix + r"\0")]
        if not character_map:
            return cls({}, None, rewrites)
        single_chars = re.escape(
            "".join(source for source in character_map if len(source) == 1)
        )
        continuation_chars = re.escape(
            "".join(sorted(set("".join(source[1:] for source in character_map))))
        )
        return cls(
            character_map,
            re.compile(rf"(?s).[\0{continuation_chars}]+|[\0{single_chars}]"),
            rewrites,
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the normalised form of each text."""
        if self.stretches:
            max_key_length = max(map(len, self.character_map))
            replace = functools.cache(functools.partial(self._mapped, max_key_length))
            mapped = (
                self.stretches.sub(lambda match: replace(match[0]), text)
                for text in texts.to_pylist()
            )
            texts = pa.array(mapped, pa.string())
        for pattern, replacement in self.rewrites:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts

    def _mapped(self, max_key_length: int, span: str) -> str:
        parts, pos = [], 0
        while pos < len(span):
            candidates = (
                span[pos : pos + length] for length in range(max_key_length, 0, -1)
            )
            source = next(
                (source for source in candidates if source in self.character_map),
                span[pos],
            )
            parts.append(self.character_map.get(source, source))
            pos += len(source)
        return "".join(parts)


@dataclass(frozen=True)
class MergeAcceptor:
    """A BPE acceptor that stores, for each piece and merge step, the next merge's rank and the first and last symbols."""

    merges: _SortedMap
    ranks: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    reachable: np.ndarray

    @classmethod
    def compile(cls, vocab: dict[str, int], scores: list[float]) -> "MergeAcceptor":
        """Replay the BPE merges within each piece. Pieces that the merges cannot produce are not ``reachable``."""
        shape = len(scores), max(map(len, vocab))
        ranks = np.full(shape, _INFINITE_COST)
        heads = np.zeros(shape, np.int32)
        tails = np.zeros(shape, np.int32)
        heads[:, 0] = tails[:, 0] = np.arange(len(scores))
        piece_to_rank = {piece: -scores[piece_id] for piece, piece_id in vocab.items()}
        merges = {}
        reachable = np.zeros(len(scores), bool)
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = (
                        piece_to_rank[piece]
                    )
            symbols = list(piece)
            for step in range(len(piece)):
                heads[piece_id, step], tails[piece_id, step] = (
                    vocab[symbols[0]],
                    vocab[symbols[-1]],
                )
                pairs = enumerate(map("".join, itertools.pairwise(symbols)))
                if not (
                    candidates := [
                        (piece_to_rank[pair], pos, pair)
                        for pos, pair in pairs
                        if pair in piece_to_rank
                    ]
                ):
                    break
                ranks[piece_id, step], pos, pair = min(candidates)
                symbols[pos : pos + 2] = [pair]
            reachable[piece_id] = len(symbols) == 1
        return cls(
            _SortedMap.of(merges, _INFINITE_COST), ranks, heads, tails, reachable
        )

    def weights(self, pairs: np.ndarray) -> np.ndarray:
        """Return the weight of each piece pair, packed as ``left << 32 | right``.

        The weight is infinite if a merge across the boundary would apply before both pieces are complete, and 0 otherwise.
        """
        weights = np.zeros(len(pairs), np.float32)
        pending = np.arange(len(pairs))
        left_step = right_step = np.zeros(len(pairs), np.int64)
        while len(pending):
            left = (pairs[pending] >> 32, left_step)
            right = (pairs[pending] & 0xFFFFFFFF, right_step)
            left_rank = self.ranks[left]
            right_rank = self.ranks[right]
            boundary_rank = self.merges.get(
                self.tails[left].astype(np.int64) << 32 | self.heads[right]
            )
            rejected = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            weights[pending[rejected]] = _INFINITE_COST
            left_first = left_rank <= right_rank
            active = ~rejected & (np.minimum(left_rank, right_rank) < _INFINITE_COST)
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
            pending = pending[active]
        return weights


@dataclass(frozen=True)
class Lexicon:
    """A byte trie: arcs keyed by ``state << 8 | byte``, the piece each state emits, and piece weights and lengths."""

    arcs: _SortedMap
    emits: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    joins: np.ndarray

    @classmethod
    def compile(
        cls, pieces: dict[bytes, int], fallback_ids: list[int], weights: np.ndarray
    ) -> "Lexicon":
        """Build the trie. ``joins`` flags the byte bigrams that occur in at least one piece."""
        arcs, emits = {}, [-1]
        lengths = np.ones(len(weights), np.int64)
        has_bigram = np.zeros(1 << 16, bool)
        for piece, piece_id in (
            {bytes([byte]): piece_id for byte, piece_id in enumerate(fallback_ids)}
            | pieces
        ).items():
            state = 0
            for byte in piece:
                state = arcs.setdefault(state << 8 | byte, len(emits))
                if state == len(emits):
                    emits.append(-1)
            emits[state], lengths[piece_id] = piece_id, len(piece)
            has_bigram[
                [first << 8 | second for first, second in itertools.pairwise(piece)]
            ] = True
        return cls(
            _SortedMap.of(arcs, np.int32(0)),
            np.array(emits),
            weights,
            lengths,
            has_bigram,
        )


class PathFinder:
    """Finds shortest paths by composing inputs with the lexicon and acceptor, caching the expanded arcs."""

    def __init__(self, lexicon: Lexicon, acceptor: MergeAcceptor | None):
        self._lexicon = lexicon
        self._follow = _memoize(lexicon.arcs.get, np.int64)
        self._pair_weights = (
            _memoize(acceptor.weights, np.float32) if acceptor else np.zeros_like
        )

    def shortest_paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the shortest path through each non-empty input, and each input's offset into them."""
        is_long = np.diff(offsets) > _MAX_LOCKSTEP_LENGTH
        ends = offsets[1:][~is_long]
        starts = offsets[:-1][~is_long]
        last_piece = self._search_in_step(data, offsets, starts)
        on_path = np.zeros(len(last_piece), bool)
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lexicon.lengths[last_piece[ends]]
            ends, starts = ends[ends > starts], starts[ends > starts]
        for start, end in zip(
            offsets[:-1][is_long].tolist(), offsets[1:][is_long].tolist()
        ):
            last_piece[start + 1 : end + 1] = self._search_alone(data[start:end])[1:]
            while end > start:
                on_path[end] = True
                end -= self._lexicon.lengths.item(last_piece.item(end))
        return (
            last_piece[on_path].astype(np.int32),
            lengths_to_offsets(on_path[1:])[offsets],
        )

    def _search_in_step(
        self, data: np.ndarray, offsets: np.ndarray, frontier: np.ndarray
    ) -> np.ndarray:
        """Return the last piece on the shortest path to each position, using a batched Viterbi search.

        The inputs starting at ``frontier`` advance in lockstep, one byte at a time. Each prefix has a unique encoding,
        so its last piece is also the only possible acceptor state at that position.
        """
        lexicon = self._lexicon
        distance = np.full(len(data) + 1, np.inf)
        last_piece = np.zeros(len(data) + 1, np.int64)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        positions = frontier
        states = np.zeros(len(frontier), np.int64)
        while len(frontier):
            states = self._follow(states << 8 | data[positions])
            positions = positions + 1
            frontier = frontier + 1
            (accepting,) = (lexicon.emits[states] >= 0).nonzero()
            pieces = lexicon.emits[states[accepting]]
            ends = positions[accepting]
            starts = ends - lexicon.lengths[pieces]
            prefix_costs = distance[starts] + self._pair_weights(
                last_piece[starts] * is_interior[starts] << 32 | pieces
            )
            costs = (
                np.where(is_interior[starts], prefix_costs, 0) + lexicon.weights[pieces]
            )
            np.minimum.at(distance, ends, costs)
            (best,) = (costs == distance[ends]).nonzero()
            last_piece[ends[best]] = pieces[best]

            frontier, (active,) = (
                frontier[is_interior[frontier]],
                ((states > 0) & is_interior[positions]).nonzero(),
            )
            positions = np.concatenate([frontier, positions[active]])
            states = np.concatenate([np.zeros_like(frontier), states[active]])
        return last_piece

    def _search_alone(self, data: np.ndarray) -> np.ndarray:
        """Run the Viterbi search on one long input, composing arcs one window at a time and relaxing them in order."""
        lexicon = self._lexicon
        max_piece_length = int(self._lexicon.lengths.max())
        distance = memoryview(np.full(len(data) + 1, np.inf))
        last_piece = memoryview(np.zeros(len(data) + 1, np.int64))
        distance[0] = 0.0
        for window_start in range(0, len(data), _WINDOW_BYTES):
            ends, pieces = self._arcs(
                data[: window_start + _WINDOW_BYTES],
                max(0, window_start - 2 * max_piece_length),
            )
            starts = ends - lexicon.lengths[pieces]
            lower, upper = np.searchsorted(ends, [starts, starts + 1])
            left, right = expand_ranges(lower, upper - lower)
            pairs = pc.unique(pieces[left] << 32 | pieces[right]).to_numpy()
            get_pair_weight = dict(
                zip(pairs.tolist(), self._pair_weights(pairs).tolist())
            ).get
            arcs = (
                column[ends > window_start].tolist()
                for column in (starts, ends, pieces, lexicon.weights[pieces])
            )
            for start, end, piece, weight in zip(*arcs):
                if (
                    cost := distance[start]
                    + get_pair_weight(last_piece[start] << 32 | piece, 0)
                    + weight
                ) < distance[end]:
                    distance[end], last_piece[end] = cost, piece
        return np.asarray(last_piece)

    def _arcs(self, data: np.ndarray, start: int) -> np.ndarray:
        """Return the end offset and id of every piece matched in ``data`` from ``start``, sorted by end, then longest first."""
        positions = np.arange(start, len(data))
        states, matches = np.zeros_like(positions), []
        while len(positions):
            states = self._follow(states << 8 | data[positions])
            positions = positions + 1
            pieces = self._lexicon.emits[states]
            active = (states > 0) & (positions < len(data))
            matches.append(np.stack([positions, pieces])[:, pieces >= 0])
            states = states[active]
            positions = positions[active]
        arcs = np.hstack(matches[::-1])
        return arcs[:, np.argsort(arcs[0], kind="stable")]
