"""Shared-prefix Viterbi segmentation of words into vocabulary pieces.

The best segmentation of a prefix does not depend on what follows it. Processing words in sorted
order is a depth-first trie traversal, using a stack with one forward entry per character. For each
word, the stack is truncated to its common prefix with the previous word, and only the entries for
the remaining suffix are computed.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_SIZE = 1_000_000


class _BoundedCache(dict):
    """A dict that computes missing values and caches them until a shared size limit is reached."""

    def __init__(self, compute: Callable, budget: Iterator[int]):
        self._compute, self._budget = compute, budget

    def __missing__(self, key):
        value = self._compute(key)
        if next(self._budget, None) is not None:
            self[key] = value
        return value


class Lattice:
    """Viterbi decoder for a unigram model that finds the highest-scoring segmentation.

    ``_last[n]`` is the final piece of the best path over the first n characters of the current
    word, and ``_forward[n]`` is that path's score. ``_open[n]`` is the longest suffix of those
    characters that is a proper prefix of a vocabulary piece. An out-of-vocabulary character becomes
    a piece with a penalty. Ties are broken in favour of the longer final piece.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._last = [""]
        self._forward = [0.0]
        self._open = [""]
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._starts = {
            piece[:length] for piece in scores for length in range(len(piece))
        }
        self._budget = iter(range(_MAX_CACHE_SIZE))
        self._endings = _BoundedCache(self._find_endings, self._budget)
        self._edges = _BoundedCache(self._edge, self._budget)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's pieces. Any order is valid, but sorted input maximizes prefix reuse."""
        last_pieces, prev_word = self._last, ""
        for word in words:
            shared_depth = 1
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                shared_depth += 1
            del (
                last_pieces[shared_depth:],
                self._forward[shared_depth:],
                self._open[shared_depth:],
            )
            self._descend(word[shared_depth - 1 :])
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := last_pieces[end])
                end -= len(piece)
            pieces.reverse()
            yield pieces
            prev_word = word

    def _descend(self, chars: str) -> None:
        """Run the forward pass, pushing one stack entry per character."""
        for char in chars:
            partial_match, edges = self._endings[self._open[-1] + char]
            best_piece, best_score = char, -math.inf
            for offset, piece, score in edges:
                if (path_score := self._forward[offset] + score) > best_score:
                    best_piece, best_score = piece, path_score
            self._last.append(best_piece)
            self._forward.append(best_score)
            self._open.append(partial_match)

    def _find_endings(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest extendable suffix and the edges of suffix pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        edges = [
            self._edges[suffix]
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next((suffix for suffix in suffixes if suffix in self._starts), ""),
            edges,
        )

    def _edge(self, piece: str) -> tuple:
        """Return a lattice edge as ``(stack offset of the piece's start, piece, score)``."""
        return -len(piece), piece, self._scores.get(piece, self._unknown)


class MergeLattice(Lattice):
    """Viterbi decoder for a BPE model, whose scores are merge priorities and are not additive.

    A sequence of pieces is the BPE tokenization if and only if each adjacent pair, tokenized on its
    own, yields that same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    A transition therefore scores 0 for such pairs and negative infinity for all others. Each prefix
    has exactly one path with score 0, so the forward entry only needs to store its final piece.
    """

    def _descend(self, chars: str) -> None:
        last_pieces = self._last
        suffix_cache = self._endings
        partial_match = self._open[-1]
        for char in chars:
            partial_match, edges = suffix_cache[partial_match + char]
            for offset, piece, may_follow in edges:
                if may_follow[last_pieces[offset]]:
                    last_pieces.append(piece)
                    break
            self._open.append(partial_match)

    def _edge(self, piece: str) -> tuple:
        return (
            -len(piece),
            piece,
            _BoundedCache(partial(self._may_follow, piece), self._budget),
        )

    def _may_follow(self, piece: str, prev_piece: str) -> bool:
        """Return whether two adjacent pieces round-trip under BPE. ``prev_piece`` may be empty."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores)
            if best_score == -math.inf:
                break
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])
