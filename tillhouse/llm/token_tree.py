"""A segment tree over a text's pre-tokens that maintains an exact token count across edits.

A byte-level tokenizer splits text into pre-tokens and encodes each independently, so counts are additive across
pre-token boundaries. Leaves are split only where the two adjacent characters guarantee such a boundary. An edit
can therefore affect only the leaves that contain the edited span or the character on either side of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

# Whitespace after non-whitespace, and punctuation after a letter or digit, always start a pre-token.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\n\r]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]")
# Edited leaves may grow to this multiple of their target length before the tree is rebuilt.
LEAF_SLACK = 4


@dataclass(frozen=True)
class LeafCounter:
    """Splits text into runs of whole pre-tokens of at least `leaf_chars` characters and counts the tokens in each."""

    encode: Callable[[str], list[int]]
    leaf_chars: int

    def leaves(self, text: str, min_chars: int = 1) -> tuple[list[int], list[int]]:
        """Return the character count and token count of each leaf."""
        size = max(self.leaf_chars, min_chars)
        start = 0
        char_counts = []
        token_counts = []
        while start < len(text):
            boundary = SAFE_SPLIT_PATTERN.search(text, start + size)
            end = boundary.start() if boundary else len(text)
            char_counts.append(end - start)
            token_counts.append(len(self.encode(text[start:end])))
            start = end
        return char_counts, token_counts


@dataclass
class TokenTree:
    """Segment tree of `chars` and `tokens` sums. The root is 1, node n has children 2n and 2n + 1; leaves may be empty."""

    text: str
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, counter: LeafCounter) -> TokenTree:
        """Build a tree by encoding the full text."""
        return cls(text, *map(_build_sum_tree, counter.leaves(text)))

    @property
    def total(self) -> int:
        """The token count of the full text."""
        return self.tokens[1]

    def replace(
        self, start: int, length: int, replacement: str, counter: LeafCounter
    ) -> int:
        """Replace a span, clipped to the text, and return the number of characters re-encoded."""
        start, end = (
            min(max(offset, 0), len(self.text))
            for offset in (start, start + max(length, 0))
        )
        first, region_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region_end = last_start + self.chars[last] + len(replacement) - (end - start)
        self.text = self.text[:start] + replacement + self.text[end:]
        region = self.text[region_start:region_end]
        num_slots = last - first + 1

        if len(region) <= LEAF_SLACK * counter.leaf_chars * num_slots:
            for sums, leaves in zip(
                (self.chars, self.tokens),
                counter.leaves(region, -(-len(region) // num_slots)),
            ):
                _update_sum_tree(sums, first, leaves + [0] * (num_slots - len(leaves)))
        else:
            self.chars, self.tokens = (
                _build_sum_tree(
                    [
                        size
                        for size in sums[len(sums) // 2 : first]
                        + leaves
                        + sums[last + 1 :]
                        if size
                    ]
                )
                for sums, leaves in zip(
                    (self.chars, self.tokens), counter.leaves(region)
                )
            )
        return len(region)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= offset:
                start, node = start + self.chars[node], node + 1
        return node, start


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * (2 * width)
    _update_sum_tree(sums, width, leaves)
    return sums


def _update_sum_tree(sums: list[int], first: int, leaves: list[int]) -> None:
    """Overwrite consecutive leaves and recompute their ancestors' sums."""
    last = first + len(leaves) - 1
    sums[first : last + 1] = leaves
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
