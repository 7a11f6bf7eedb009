"""Bit flags (cues) that suggest the role of a web page element. The boosted trees learn how to weight them."""

import re
from collections.abc import Sequence

Attributes = Sequence[tuple[str, str | None]]

# Keywords in tag names and attributes that suggest an element's role.
CUE_WORDS = {
    "article": "article articlebody main",
    "content": "body content entry post prose story text",
    "header": "brand header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
    "social": "follow share sharing social tags",
}
CUES = {name: 1 << bit for bit, name in enumerate(CUE_WORDS)}
CONTENT_CUES = CUES["article"] | CUES["content"]
# Prefixes and suffixes that are concatenated with cue words, as in `commentlist` or `topnav`.
AFFIXES = (
    "area bar block bottom box container left links list main page reader right section site slot sub top user "
    "wrap wrapper"
).split()
CUE_OF_WORD = {
    variant: CUES[name]
    for name, words in CUE_WORDS.items()
    for word in words.split()
    for affix in ("", *AFFIXES)
    for variant in (affix + word, word + affix)
}

# English captions that label boilerplate sections. Each pattern must match the whole text.
CAPTIONS = {
    "comment": r"(?:reader |user )?comments(?: \(\d+\))?|\d+ (?:comments?|replies|responses?)|leave a reply",
    "advert": "advertisements?|sponsored(?: content| links)?",
    "sidebar": "(?:popular|recent|related) (?:articles|posts|stories)|most read|you (?:may|might) also like",
    "social": "follow us|share this(?: article| post| story)?",
}
CAPTION = re.compile(
    "|".join(f"(?P<{name}>(?:{pattern}):?)" for name, pattern in CAPTIONS.items()),
    re.IGNORECASE,
)

NAMING_ATTRIBUTES = frozenset(
    "class data-component data-role data-testid id itemprop role".split()
)
# Modifiers such as `has-sidebar` or `tag-cookies` describe an element but don't identify its role.
QUALIFYING_NAME = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def get_element_cues(tag: str, attributes: Attributes) -> int:
    """Return the bitmask of cues found in an element's tag name and attributes."""
    words, label_cue = tag.split("-"), 0
    for name, value in attributes:
        if name in NAMING_ATTRIBUTES:
            words += _words(QUALIFYING_NAME.sub("", value or ""))
        elif name == "aria-label":
            label_cue = get_caption_cue(value or "")
        elif name == "data-ad" or name.startswith("data-ad-"):
            words.append("ad")
    return sum({CUE_OF_WORD.get(word, 0) for word in words}) | label_cue


def get_caption_cue(text: str) -> int:
    """Return the cue for a text that fully matches a known caption, or 0 if there is no match."""
    match = CAPTION.fullmatch(text)
    return CUES[match.lastgroup] if match else 0


def is_heading_anchor(element_id: str, heading: str) -> bool:
    """Return whether an id is just a heading's slug, such as `side-effects`, and so names a topic, not a role."""
    words = _words(element_id)
    return words == _words(heading) and not all(
        word in CUE_OF_WORD or word in AFFIXES for word in words
    )


def get_boilerplate_cues(cues: int, inherited_cues: int) -> int:
    """Return the cues that indicate boilerplate. A header inside the content counts as part of the article."""
    return cues & ~(
        CONTENT_CUES | (CUES["header"] if (cues | inherited_cues) & CONTENT_CUES else 0)
    )


def _words(name: str) -> list[str]:
    return [word.lower() for word in NAME_WORD.findall(name)]
