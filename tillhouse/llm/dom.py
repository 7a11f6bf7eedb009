"""Lenient parsing of HTML, including malformed markup, into a tree of block elements and text nodes."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tillhouse.llm.cues import (
    CONTENT_CUES,
    Attributes,
    get_caption_cue,
    get_element_cues,
    is_heading_anchor,
)

# Groups of HTML elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
CONTROL_TAGS = frozenset("button input label select textarea".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"p", "pre"}
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol search section summary table tbody td tfoot th thead tr ul".split()
)
NON_CAPTION_TAGS = frozenset("dd dt h1 li pre td th".split())
# The open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight significant digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element, or a text node that carries its parent's tag. Counts exclude descendant nodes."""

    parent: int
    tag: str
    cues: int = 0
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order. The first node is the root and is its own parent."""
    parser = _TreeBuilder()
    # Browsers treat marked sections as comments; the standard library parser raises on unknown ones.
    parser.feed(OVERLONG_REFERENCE.sub(r"&#\1", html).replace("<![", "<!_["))
    parser.close()

    nodes = parser.nodes
    for index, element_id, cues_without_id in parser.named_by_id:
        if is_heading_anchor(element_id, _get_heading_text(nodes, index)):
            nodes[index].cues = cues_without_id
    for index, node in enumerate(nodes):
        is_leading_text = node.text and 0 < node.parent == index - 1
        if (
            is_leading_text
            and not node.link_chars
            and node.tag not in NON_CAPTION_TAGS
            and (cue := get_caption_cue(node.text))
        ):
            captioned_element = _find_captioned_element(nodes, index)
            captioned_element.cues = captioned_element.cues or cue
    return nodes


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(0, "body")]
        # (node index, id, cues ignoring the id) for each node that has both cues and an id.
        self.named_by_id = []
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._run, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag in ("html", "head", "body"):
            return
        cues = get_element_cues(tag, attrs)
        is_hidden = tag in NON_CONTENT_TAGS or _is_hidden(attrs)
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        parent = self._open[-1]
        block = self.nodes[parent.node]
        is_hidden = is_hidden or parent.is_unseen
        # Within prose, an inline element is part of the sentence regardless of its cues.
        treat_as_block = (
            tag not in VOID_TAGS
            and cues & ~CONTENT_CUES
            and block.tag not in PROSE_TAGS
        )

        if (tag in BLOCK_TAGS or treat_as_block) and not is_hidden:
            self._end_run()
            if cues and (element_id := dict(attrs).get("id")):
                cues_without_id = get_element_cues(
                    tag, [(name, value) for name, value in attrs if name != "id"]
                )
                self.named_by_id.append((len(self.nodes), element_id, cues_without_id))
            self.nodes.append(Node(parent.node, tag, cues))
            self._push(
                _OpenElement(
                    tag, len(self.nodes) - 1, parent.in_link or tag == "a", False
                )
            )
            return
        block.inline_tags += 1
        block.controls += tag in CONTROL_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_run()
        elif tag not in VOID_TAGS and (is_hidden or tag == "a" or self._open_tags[tag]):
            is_link = tag == "a" and any(name == "href" for name, _ in attrs)
            self._push(
                _OpenElement(tag, parent.node, parent.in_link or is_link, is_hidden)
            )

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].node != self._open[-2].node:
                self._end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._run.append(data)
            self._link_chars += len(data) if self._open[-1].in_link else 0

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the incomplete markup.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.reset()
        super().close()
        self._end_run()

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _end_implied(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while True:
            current = self._open[-1]
            open_tag = (
                current.tag if current.is_unseen else self.nodes[current.node].tag
            )
            if open_tag != "p" and open_tag not in tags_to_close:
                break
            self.handle_endtag(open_tag)

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            parent = self._open[-1].node
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].tag,
                    0,
                    text,
                    min(self._link_chars, len(text)),
                )
            )
        self._run, self._link_chars = [], 0


def _is_hidden(attributes: Attributes) -> bool:
    return any(
        name == "hidden" or name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attributes
    )


def _get_heading_text(nodes: list[Node], element_index: int) -> str:
    """Return the heading text if the element is a heading or starts with one, otherwise an empty string."""
    for parent_index, node in enumerate(
        nodes[element_index + 1 : element_index + 3], element_index
    ):
        if node.parent != parent_index:
            break
        if node.text and node.tag in HEADINGS:
            return node.text
    return ""


def _find_captioned_element(nodes: list[Node], text_index: int) -> Node:
    """Return the element that a leading text node labels, which is normally its parent.

    If the text is the parent's only content and the parent is the first child of a non-root element
    without cues, return that grandparent instead.
    """
    parent = nodes[text_index].parent
    is_only_child = (
        text_index + 1 == len(nodes) or nodes[text_index + 1].parent < parent
    )
    grandparent = nodes[parent].parent
    return nodes[
        (
            grandparent
            if is_only_child
            and 0 < grandparent == parent - 1
            and not nodes[grandparent].cues
            else parent
        )
    ]
