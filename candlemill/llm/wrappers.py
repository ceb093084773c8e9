"""Wrapper induction: infer union-free regular expressions over HTML tokens by aligning pages.

Follows Crescenzi, Mecca and Merialdo (VLDB 2001). A wrapper starts as the token stream of a single
page and is generalized with each additional page. Text mismatches become slots. Tag mismatches
become a repeated group if they repeat the preceding tokens, and an optional group otherwise.
Alternation is not supported. Start and end tags delimit a section of the stream, so expressions
are stored as trees and each level is aligned independently.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"
_MAX_GROUP_TOKENS = 4


@dataclass(slots=True)
class Slot:
    """Aggregate statistics for the text blocks at one position in a pattern.

    ``text`` and ``page`` are digests of the text and of the page content; each becomes None once
    values differ. ``blocks`` holds the current page's text block indices and is not serialized.
    """

    chars: int
    link_chars: int
    text: int | None
    page: int | None = None
    pages: int = 0
    blocks: list[int] = field(default_factory=list)

    def absorb(self, other: "Slot") -> None:
        """Merge another slot's statistics into this one."""
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.pages += other.pages
        self.blocks += other.blocks
        if self.text != other.text:
            self.text = None
        if self.page != other.page:
            self.page = None


@dataclass(slots=True)
class Pattern:
    """A pattern node: a text slot, an HTML element, or a group (with a parenthesized token)."""

    token: str
    children: list["Pattern"]
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False

    def absorb(self, other: "Pattern") -> "Pattern":
        """Generalize this pattern in place to also match ``other``, which must not be reused."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.slot:
            self.slot.absorb(other.slot)
            return self
        children = []
        for left, right in align(self.children, other.children):
            if left and right:
                children.append(left.absorb(right))
            else:
                children.append(left or right)
                children[-1].optional = True
        self.children = children
        return self

    def size(self) -> int:
        """Return the total number of slots, elements and groups."""
        return 1 + sum(child.size() for child in self.children)

    def size_with(self, other: "Pattern") -> int:
        """Return the size after merging with ``other``, without modifying either pattern."""
        return 1 + sum(
            left.size_with(right) if left and right else (left or right).size()
            for left, right in align(self.children, other.children)
        )

    def leaves(self) -> Iterator["Pattern"]:
        """Yield the slot nodes in document order."""
        if self.slot:
            yield self
        for child in self.children:
            yield from child.leaves()

    def __str__(self) -> str:
        """Format the pattern as an expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        body = TEXT if self.slot else "".join(map(str, self.children))
        if not self.slot and not self.token.startswith("("):
            body = f"<{self.token}>{body}</{self.token.partition(' ')[0]}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def to_json(self) -> str:
        """Serialize the pattern and its slot statistics to JSON."""
        return json.dumps(self._as_list(), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Pattern":
        """Deserialize a pattern produced by ``to_json``."""
        return cls._from_list(*json.loads(text))

    def _as_list(self) -> list:
        slot = self.slot
        stats = (
            [slot.chars, slot.link_chars, slot.text, slot.page, slot.pages]
            if slot
            else None
        )
        children = [child._as_list() for child in self.children]
        return [self.token, int(self.optional), int(self.repeated), stats or children]

    @classmethod
    def _from_list(
        cls, token: str, optional: int, repeated: int, payload: list
    ) -> "Pattern":
        slot = Slot(*payload) if token == TEXT else None
        children = [] if slot else [cls._from_list(*child) for child in payload]
        return cls(token, children, slot, bool(optional), bool(repeated))


def fold_repeats(siblings: list[Pattern]) -> list[Pattern]:
    """Collapse each run of repeating tokens into one repeated pattern, shortest period first."""
    for period in range(1, _MAX_GROUP_TOKENS + 1):
        tokens = _tokens(siblings)
        if len(tokens) < 2 * period or len(set(tokens)) == len(tokens):
            break
        collapsed, start = [], 0
        while start < len(tokens):
            unit = tokens[start : start + period]
            end = start + period
            if tokens[end : end + period] != unit:
                collapsed.append(siblings[start])
                start += 1
                continue
            repeated = _group(siblings[start:end])
            while tokens[end : end + period] == unit:
                repeated.absorb(_group(siblings[end : end + period]))
                end += period
            repeated.repeated = True
            collapsed.append(repeated)
            start = end
        siblings = collapsed
    return siblings


def align(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    """Align two sibling sequences, pairing unmatched nodes with None.

    On a mismatch, look ahead in each sequence for the other's current token. The insertion is
    attributed to the side that reaches a match sooner, or by skipping an already optional node.
    """
    if _tokens(left) == _tokens(right):
        return zip(left, right, strict=True)
    return _resolve_mismatches(_regroup(left, right), _regroup(right, left))


def _resolve_mismatches(
    left: list[Pattern], right: list[Pattern]
) -> Iterator[tuple[Pattern | None, Pattern | None]]:
    left_positions = _index_token_positions(left)
    right_positions = _index_token_positions(right)
    left_idx = right_idx = 0
    while left_idx < len(left) and right_idx < len(right):
        left_node, right_node = left[left_idx], right[right_idx]
        left_distance = _distance_to_next(left_positions[right_node.token], left_idx)
        right_distance = _distance_to_next(right_positions[left_node.token], right_idx)
        if left_distance == 0:
            yield left_node, right_node
            left_idx, right_idx = left_idx + 1, right_idx + 1
        elif left_distance <= right_distance or (
            left_node.optional and left_distance < math.inf
        ):
            yield left_node, None
            left_idx += 1
        else:
            yield None, right_node
            right_idx += 1
    yield from ((left_node, None) for left_node in left[left_idx:])
    yield from ((None, right_node) for right_node in right[right_idx:])


def _tokens(siblings: list[Pattern]) -> list[str]:
    return [sibling.token for sibling in siblings]


def _index_token_positions(siblings: list[Pattern]) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position, sibling in enumerate(siblings):
        positions[sibling.token].append(position)
    return positions


def _distance_to_next(positions: list[int], start: int) -> float:
    idx = bisect_left(positions, start)
    return positions[idx] - start if idx < len(positions) else math.inf


def _group(members: list[Pattern]) -> Pattern:
    return (
        members[0]
        if len(members) == 1
        else Pattern(f"({','.join(_tokens(members))})", members)
    )


def _regroup(siblings: list[Pattern], others: list[Pattern]) -> list[Pattern]:
    """Group runs of siblings whose tokens match an existing group in ``others``."""
    units = {
        tuple(_tokens(other.children))
        for other in others
        if other.token.startswith("(")
    }
    if not units:
        return siblings
    tokens, grouped, start = tuple(_tokens(siblings)), [], 0
    while start < len(tokens):
        sizes = range(_MAX_GROUP_TOKENS, 1, -1)
        size = next(
            (size for size in sizes if tokens[start : start + size] in units), 1
        )
        grouped.append(_group(siblings[start : start + size]))
        start += size
    return grouped
