"""Labelled training pages for an unlabelled corpus.

Pages that mark their article with HTML landmarks are labelled automatically. Synthetic pages cover the cases they
miss: layouts with or without descriptive class names, misleading wrappers, and boilerplate inside the article.
"""

import random
from collections.abc import Callable, Iterator

from tillhouse.llm.cues import CUE_WORDS, get_boilerplate_cues
from tillhouse.llm.dom import parse

BLOCK_BREAK = "\n\n"
LANDMARK_TAGS = {
    "article": "article",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
}
# Class names that real sites use for page-level wrapper elements.
WRAPPER_NAMES = (
    "page",
    "container",
    "row",
    "site-content",
    "sidebar-left",
    "layout ads-enabled",
    "nav-closed",
)


def extract_landmark_text(html: str) -> str | None:
    """Return the text of the page's only non-boilerplate <article>, excluding nested boilerplate, or None."""
    states, n_articles, blocks = [], 0, []
    for node in parse(html):
        in_article, in_boilerplate, cues = (
            states[node.parent] if states else (False, False, 0)
        )
        in_boilerplate = in_boilerplate or bool(get_boilerplate_cues(node.cues, cues))
        is_article_start = (
            node.tag == "article" and not node.text and not in_boilerplate
        )
        states.append(
            (in_article or is_article_start, in_boilerplate, cues | node.cues)
        )
        n_articles += is_article_start
        if node.text and in_article and not in_boilerplate:
            blocks.append(node.text)
    return BLOCK_BREAK.join(blocks) if n_articles == 1 and blocks else None


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs for pages of filler words in random layouts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(5000)
    ]
    for _ in range(n_pages):
        generator = _PageGenerator(rng, words)
        yield generator.page(), BLOCK_BREAK.join(generator.main_blocks)


class _PageGenerator:
    """Generates one page in a single markup style and records its article's text blocks in `main_blocks`."""

    def __init__(self, rng: random.Random, words: list[str]):
        self._draws, self._words = rng, words
        self._markup = rng.choice(
            ["landmarks", "landmarks", "names", "names", "anonymous"]
        )
        # Boilerplate inside the article always gets a tag or class name, as nothing else distinguishes it from the text.
        self._is_in_article = False
        self.main_blocks = []

    def page(self) -> str:
        above = self._some_of(self._notice, self._header, self._menu, self._advert)
        self._is_in_article = True
        article = self._article() if self._chance(0.95) else ""
        self._is_in_article = False
        column = article + self._some_of(
            self._social, self._advert, self._comments, chance=0.3
        )
        if self._chance(0.5):
            column = (
                f"<main>{column}</main>"
                if self._markup == "landmarks"
                else self._box("content", column)
            )
        columns = self._draws.sample([column, self._some_of(self._sidebar)], 2)
        if self._chance(0.1):
            columns = ["<table><tr>", *[f"<td>{cell}" for cell in columns], "</table>"]
        below = self._some_of(self._form, self._notice, chance=0.2) + self._some_of(
            self._footer, chance=0.8
        )
        above, below = (
            part + self._some_of(self._wordy_furniture, chance=0.12)
            for part in (above, below)
        )
        if self._chance(0.08):
            above, columns, below = "", [article], ""
        return self._wrapped(above + self._wrapped("".join(columns)) + below)

    def _article(self) -> str:
        title = (
            f"<h1>{self._main(self._phrase(1, 12))}</h1>" if self._chance(0.85) else ""
        )
        if self._chance(0.2):
            title = self._box("header", title)
        max_words = self._draws.choice([6, 25, 60, 150])
        tag = self._draws.choice(["p"] * 7 + ["div"])
        parts = [f"<{tag}>{self._prose(max_words)}</{tag}>"]
        for _ in range(self._draws.choice([0, 1, 2, 3, 5, 8, 16])):
            parts.append(
                self._insert()
                if self._chance(0.25)
                else f"<{tag}>{self._prose(max_words)}</{tag}>"
            )
        body = (
            self._box("content", "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )
        if self._markup == "anonymous":
            return (
                self._box("article", title + body)
                if self._chance(0.8)
                else title + body
            )
        boilerplate_builders = (
            self._social,
            self._footer,
            self._sidebar,
            self._comments,
            self._wordy_furniture,
        )
        trailing = self._some_of(*boilerplate_builders, chance=0.08)
        return (
            self._box("article", title + body + trailing)
            if self._chance(0.93)
            else title + body + trailing
        )

    def _insert(self) -> str:
        """Generate a random element to place between article paragraphs."""
        match self._draws.randrange(7):
            case 0 | 1:
                return f"<h2>{self._main(self._phrase(1, 8))}</h2>"
            case 2:
                return f"<ul>{self._several(lambda: f'<li>{self._prose(12)}', 5)}</ul>"
            case 3:
                rows = self._several(
                    lambda: "<tr>" + self._several(lambda: f"<td>{self._prose(3)}", 3),
                    3,
                )
                return f"<table>{rows}</table>"
            case 4 if self._markup != "anonymous":
                return self._draws.choice(
                    [self._advert, self._social, self._form, self._notice]
                )()
            case _:
                tag = self._draws.choice(["blockquote", "pre", "section"])
                return f"<{tag}>{'<p>' * (tag != 'pre' and self._chance(0.6))}{self._prose(40)}</{tag}>"

    def _prose(self, max_words: int) -> str:
        words = self._main(
            self._sentences(1, max_words)
            if self._chance(0.85)
            else self._phrase(1, max_words)
        ).split()
        for tag in self._draws.choices(
            ["a href=/", "b", "em"], k=self._draws.choice([0, 0, 0, 1, 3])
        ):
            index = self._draws.randrange(len(words))
            words[index] = f"<{tag}>{words[index]}</{tag.split()[0]}>"
        return " ".join(words)

    def _header(self) -> str:
        tag = self._draws.choice(["div", "div", "h1", "h2"])
        name = self._link(3) if self._chance(0.6) else self._phrase(1, 4)
        return self._box(
            "header",
            f"<{tag}>{name}</{tag}>"
            + self._some_of(lambda: self._remark(10), self._menu),
        )

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _social(self) -> str:
        return self._box(
            "social", self._some_of(lambda: self._phrase(1, 3)) + self._links(1)
        )

    def _notice(self) -> str:
        return self._box(
            "notice",
            self._remark(35)
            + self._some_of(lambda: self._link(3), lambda: "<button></button>"),
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._remark(25) if self._chance(0.6) else f"<img>{self._link(12)}",
        )

    def _form(self) -> str:
        fields = self._several(lambda: f"<label>{self._phrase(1, 3)}</label><input>", 3)
        return f"<form>{self._some_of(lambda: self._remark(25))}{fields}</form>"

    def _sidebar(self) -> str:
        def build_widget() -> str:
            teaser = self._box("article", f"<h3>{self._link(8)}</h3>{self._remark(25)}")
            content = self._draws.choice(
                [self._links(8), self._links(3), self._remark(60), teaser]
            )
            return self._some_of(lambda: f"<h3>{self._phrase(1, 3)}</h3>") + content

        return self._box("sidebar", self._several(build_widget, 2))

    def _comments(self) -> str:
        """Generate a comment thread, possibly far longer than the article. Only its class identifies a bare thread."""

        def build_author() -> str:
            return (
                f"<div>{self._link(2)} {self._phrase(1, 3)}</div>"
                if self._chance(0.6)
                else f"{self._phrase(1, 2)} "
            )

        def build_comment() -> str:
            text = (
                self._box("content", self._remark(80))
                if self._chance(0.3)
                else self._remark(80)
            )
            comment_html = self._some_of(build_author, chance=0.8) + text
            return (
                f"<li>{comment_html}</li>"
                if style == "list"
                else self._box(style, comment_html)
            )

        style = self._draws.choice(["comment", "article", "list", "bare"])
        max_count = self._draws.choice([5, 5, 20])
        heading = self._some_of(lambda: f"<h3>{self._phrase(1, 2)}</h3>")
        if style == "bare":
            return self._named(
                "comment",
                heading
                + self._several(lambda: f"<p>{self._sentences(2, 80)}</p>", max_count),
            )
        return self._box("comment", heading + self._several(build_comment, max_count))

    def _footer(self) -> str:
        return self._box(
            "footer", self._some_of(lambda: self._links(2)) + self._remark(30)
        )

    def _wordy_furniture(self) -> str:
        """Generate prose boilerplate, such as terms of use.

        It reads like the article and may be longer, so only its tag or class name identifies it.
        """
        role = self._draws.choice(["advert", "footer", "form", "notice", "sidebar"])
        max_words = self._draws.choice([25, 80])
        max_count = self._draws.choice([4, 20])
        prose = self._several(
            lambda: f"<p>{self._sentences(2, max_words)}</p>", max_count
        )
        return (
            f"<form>{prose}<input></form>"
            if role == "form"
            else self._named(role, prose)
        )

    def _box(self, role: str, inner_html: str) -> str:
        """Wrap `inner_html` in an element that signals its role, as far as the page's markup style allows."""
        if self._markup == "landmarks" and role in LANDMARK_TAGS and self._chance(0.9):
            return f"<{LANDMARK_TAGS[role]}>{inner_html}</{LANDMARK_TAGS[role]}>"
        no_class_probability = (
            0.25
            if role in ("article", "content")
            else 0 if self._is_in_article else 0.15
        )
        if self._markup == "anonymous" or self._chance(no_class_probability):
            return f"<div>{inner_html}</div>"
        return self._named(
            "content" if role == "article" and self._chance(0.6) else role, inner_html
        )

    def _named(self, role: str, inner_html: str) -> str:
        return f'<div class="{self._draws.choice(CUE_WORDS[role].split())}">{inner_html}</div>'

    def _wrapped(self, html: str) -> str:
        while self._chance(0.3):
            tag = "form" if self._chance(0.08) else "div"
            html = f'<{tag} class="{self._draws.choice(WRAPPER_NAMES) * self._chance(0.6)}">{html}</{tag}>'
        return html

    def _links(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 7)}</ul>"
        return self._several(lambda: f"{self._link(max_words)} | ", 7)

    def _link(self, max_words: int) -> str:
        return f"<a href=/>{self._phrase(1, max_words)}</a>"

    def _remark(self, max_words: int) -> str:
        text = self._sentences(2, max_words)
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _sentences(self, min_words: int, max_words: int) -> str:
        words = self._phrase(min_words, max_words).split()
        return "".join(
            map(
                str.__add__,
                words,
                self._draws.choices([" ", ", ", ". "], [12, 1, 1], k=len(words)),
            )
        )[:-1]

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._draws.choices(
                self._words, k=self._draws.randint(min_words, max_words)
            )
        )

    def _main(self, text: str) -> str:
        self.main_blocks.append(text)
        return text

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._draws.randint(1, max_count)))

    def _some_of(self, *builders: Callable[[], str], chance: float = 0.55) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _chance(self, chance: float) -> bool:
        return self._draws.random() < chance
