"""Extract numeric features for each DOM node in a batch of pages. Only the cue features are language-dependent."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.cues import CONTENT_CUES, CUES, get_boilerplate_cues
from tillhouse.llm.dom import Node

# Groups of similar tags. All other tags are treated as generic containers.
TAG_CATEGORIES = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "dl ol ul",
    "dd dt li",
    "table tbody thead tr",
    "td th",
    "blockquote pre",
)
TAG_TO_CATEGORY = {
    tag: category
    for category, tags in enumerate(TAG_CATEGORIES, 1)
    for tag in tags.split()
}
PUNCTUATION = ".,。，"


class NodeTable:
    """The nodes of a batch of pages, indexed in document order so that each subtree is a contiguous range."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.page_starts = lengths_to_offsets([len(page) for page in pages])
        self.root = np.repeat(self.page_starts[:-1], np.diff(self.page_starts))
        self.parent = self.root + self._each("parent")
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        subtree_ends = list(range(1, len(self.nodes) + 1))
        for node, parent in reversed(list(enumerate(self.parent.tolist()))):
            subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[node])
        self.end = np.array(subtree_ends)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and all of its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape (num_features, num_nodes)."""
        chars = self.subtree_sums(self.own_chars)
        link_chars = self.subtree_sums(self._each("link_chars"))
        prose_ratio = _safe_ratio(chars - link_chars, (chars - link_chars)[self.root])
        link_density = _safe_ratio(link_chars, chars)
        categories = np.array([TAG_TO_CATEGORY.get(node.tag, 0) for node in self.nodes])
        # Text nodes use the context features of their enclosing element.
        element = np.where(self.own_chars > 0, self.parent, np.arange(len(chars)))
        container = self.parent[element]
        densities = [
            chars,
            prose_ratio,
            link_density,
            *self._densities(chars, categories),
        ]
        feature_arrays = [
            self.own_chars > 0,
            *[categories == category for category in range(len(TAG_CATEGORIES) + 1)],
            *densities,
            *[density[container] for density in densities[1:]],
            prose_ratio[self.parent[container]],
            link_density[self.parent[container]],
            *[
                statistic[element]
                for statistic in self._sibling_statistics(
                    chars, link_density, categories
                )
            ],
            *self._places(chars, categories, container),
            *self._cues(prose_ratio, categories),
        ]
        return np.array(feature_arrays, np.float32)

    def _each(self, attribute: str) -> np.ndarray:
        return np.array([getattr(node, attribute) for node in self.nodes])

    def _densities(self, chars: np.ndarray, categories: np.ndarray) -> list[np.ndarray]:
        punctuation_counts = self.subtree_sums(
            [
                sum(map(node.text.count, PUNCTUATION)) if node.text else 0
                for node in self.nodes
            ]
        )
        tag_counts = self.subtree_sums(
            self._each("inline_tags") + (self.own_chars == 0)
        )
        paragraph_chars = np.bincount(
            self.parent, chars * (categories == TAG_TO_CATEGORY["p"]), len(chars)
        )
        return [
            _safe_ratio(chars, tag_counts),
            _safe_ratio(chars, self.subtree_sums(self.own_chars > 0)),
            _safe_ratio(punctuation_counts, chars),
            _safe_ratio(paragraph_chars, chars),
            self.subtree_sums(self._each("controls")),
        ]

    def _sibling_statistics(
        self, chars: np.ndarray, link_density: np.ndarray, categories: np.ndarray
    ) -> list[np.ndarray]:
        indices = np.arange(len(chars))
        is_child = self.parent != indices
        sibling_counts = np.bincount(self.parent, is_child, len(chars))[self.parent]
        parent_category_key = self.parent * (len(TAG_CATEGORIES) + 1) + categories
        _, group_ids, group_sizes = np.unique(
            parent_category_key, return_inverse=True, return_counts=True
        )
        max_child_chars = np.zeros(len(chars), np.int64)
        np.maximum.at(max_child_chars, self.parent, chars * is_child)
        has_next = self.end < self.end[self.parent]
        next_sibling = np.where(has_next, self.end, -1)
        previous_sibling = np.full(len(chars), -1)
        previous_sibling[self.end[has_next]] = indices[has_next]
        padded_features = [
            np.append(values, -1) for values in (chars, link_density, categories)
        ]
        return [
            sibling_counts,
            _safe_ratio(group_sizes[group_ids], sibling_counts),
            _safe_ratio(chars, max_child_chars[self.parent]),
            _safe_ratio(chars, chars[self.parent]),
            *[
                values[sibling]
                for values in padded_features
                for sibling in (previous_sibling, next_sibling)
            ],
        ]

    def _places(
        self, chars: np.ndarray, categories: np.ndarray, container: np.ndarray
    ) -> list[np.ndarray]:
        """Return features for each node's position within the page text and relative to the main heading."""
        is_heading = categories == TAG_TO_CATEGORY["h1"]
        text_offset = lengths_to_offsets(self.own_chars)[:-1]
        headings_before = lengths_to_offsets(is_heading)[:-1]
        has_heading = self.subtree_sums(is_heading) > 0
        text_offset = text_offset - text_offset[self.root]
        return [
            _safe_ratio(text_offset, chars[self.root]),
            _safe_ratio(text_offset + chars, chars[self.root]),
            headings_before > headings_before[self.root],
            has_heading,
            has_heading[container],
            has_heading[self.root],
        ]

    def _cues(
        self, prose_ratio: np.ndarray, categories: np.ndarray
    ) -> list[np.ndarray]:
        """Return depth and attribute-token features.

        A cue on a page-wide wrapper is a weak signal, so the prose ratio of the node carrying the cue is included.
        """
        inherited = []
        for index, (node, parent) in enumerate(zip(self.nodes, self.parent.tolist())):
            depth, cues, content_ancestor, boilerplate_ancestor = (
                inherited[parent] if parent < index else (0, 0, -1, -1)
            )
            if node.cues:
                content_ancestor = (
                    index if node.cues & CONTENT_CUES else content_ancestor
                )
                boilerplate_ancestor = (
                    index
                    if get_boilerplate_cues(node.cues, cues)
                    else boilerplate_ancestor
                )
            inherited.append(
                (depth + 1, cues | node.cues, content_ancestor, boilerplate_ancestor)
            )
        depth, cues, content_ancestor, boilerplate_ancestor = np.array(inherited).T
        own_cues = self._each("cues")
        padded_prose_ratio = np.append(prose_ratio, 2.0)
        has_article = self.subtree_sums(own_cues & CUES["article"]) > 0
        content_signals = self.subtree_sums(
            (own_cues & CONTENT_CUES > 0) | (categories == TAG_TO_CATEGORY["h1"])
        )
        in_pure_boilerplate = (boilerplate_ancestor >= 0) & (
            content_signals[boilerplate_ancestor] == 0
        )
        # Exclude boilerplate so that even a short article accounts for most of its page's text.
        content_chars = self.subtree_sums(
            (self.own_chars - self._each("link_chars")) * ~in_pure_boilerplate
        )
        content_ratio = _safe_ratio(content_chars, content_chars[self.root])
        return [
            depth,
            content_ratio,
            np.append(content_ratio, -1.0)[content_ancestor] * ~in_pure_boilerplate,
            in_pure_boilerplate,
            in_pure_boilerplate & (content_signals[self.root] > 0),
            *[cues & cue > 0 for cue in CUES.values()],
            np.sign(content_ancestor - boilerplate_ancestor),
            padded_prose_ratio[content_ancestor],
            padded_prose_ratio[boilerplate_ancestor],
            boilerplate_ancestor == np.arange(len(own_cues)),
            self.subtree_sums(own_cues & CONTENT_CUES) > 0,
            has_article,
            has_article[self.root] & ~has_article & (cues & CUES["article"] == 0),
        ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
