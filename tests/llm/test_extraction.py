"""Test main-text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.rows import bag, create_df
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import parse
from tillhouse.llm.extraction import (
    select_best_subtree,
    extract_main_text,
    extract_batch_texts,
    train_extractor,
)
from tillhouse.llm.page_examples import generate_synthetic_pages
from tillhouse.llm.queries import page_main_text

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town stood in a foot of water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers expect it to fall by Friday, though more rain is forecast for the hills, where it began."
READER_COMMENT = "I have lived here for forty years, and I have never seen anything like it. Somebody should resign."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
ARTICLE_HTML = f"<h1>Flood in the valley</h1><p>{FIRST_PARAGRAPH}</p><h2>What comes next</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Flood in the valley\n\n{FIRST_PARAGRAPH}\n\nWhat comes next\n\n{SECOND_PARAGRAPH}"
)

LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily Example</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><h3>Comments</h3><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><form><p>Join our list.</p><input></form><footer>© Example</footer>""",
    "class names": f"""<div class=cookieNotice>We use cookies, as everyone does. <button>OK</button></div>
        <div class="page has-sidebar"><div id=top-menu>{MENU_HTML}</div><div class=post-content>{ARTICLE_HTML}</div>
        <div class=sidebar><p>{READER_COMMENT}</p></div>
        <div class=comment-list><div class=comment>{READER_COMMENT}</div></div></div>""",
    "no hints": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div><div>© Example Press Ltd</div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
    "a form around all": f"<form id=page><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Imprint</footer></form>",
    "furniture inside": f"""<article>{ARTICLE_HTML.replace("<h2>", f"<div class=ad-slot>{READER_COMMENT}</div><h2>")}
        <div class=share>{MENU_HTML}</div><div class=comments><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></article>""",
    "misleading names": f"<div class=sidebar-left><article class='post has-comments tag-ads'>{ARTICLE_HTML}</article></div>",
    "names run together": f"""<div id=topnav>{MENU_HTML}</div><div id=maincontent>{ARTICLE_HTML}<div class=adbox>{READER_COMMENT}</div>
        </div><div id=rightsidebar>{READER_COMMENT}</div><ol class=commentlist>{f"<li>Ann<p>{READER_COMMENT} {READER_COMMENT}" * 12}</ol>""",
    "other attributes": f"""<main>{ARTICLE_HTML}<div data-ad-slot=12><p>{READER_COMMENT}</div><div data-testid=signup><p>{READER_COMMENT}</div>
        <section aria-label="Reader comments"><p>{READER_COMMENT}<p>{READER_COMMENT}</section></main>""",
    "captions": f"""<main>{ARTICLE_HTML}<div><span>Advertisement</span><p>{READER_COMMENT}</div>
        <section><h2>2 comments</h2><p>{READER_COMMENT}<p>{READER_COMMENT}</section></main>""",
    "a long thread": f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><div class=comments>{f'<p>{READER_COMMENT}' * 60}</div>",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return train_extractor(spark.read.parquet(f"{small_tables}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n &amp;&nbsp;b&#33; <b>c</b>d<br>e &lt;p&gt;", ["a & b! cd e <p>"]),
        (
            "<title>t</title><script>'</p>x'</script><style>p{}</style><!-- <p>c --><p>a<p>b</div>c",
            ["a", "bc"],
        ),
        ("<div>a<p>b</p>c<hr>d</div>", ["a", "b", "c", "d"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<p style='display: none'>f<p>g",
            ["ae", "g"],
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ("<p>a<![odd]]>b<svg><text>c</text></svg><svg/>d<a href='cut", ["abd"]),
        ("plain < text & more", ["plain < text & more"]),
    ],
)
def test_parsed_text_matches_browser_rendering(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


def test_character_references_of_any_length_are_decoded():
    zero_padded, out_of_range = f"&#{'0' * 5_000}65;", f"&#{'1' * 5_000};"
    assert (
        parse(
            f"<p title='{out_of_range}'>{zero_padded}{out_of_range}&#000000000;&#1114109;"
        )[-1].text
        == "A��\U0010fffd"
    )


def test_handles_random_malformed_html(model):
    rng = random.Random(1)
    tags = "p div a li td tr h1 b button svg script span table article body br".split()
    templates = ("<{}>", "</{}>", "<{} class=ad>", "<{} hidden>")
    fragments = [
        *[template.format(tag) for tag in tags for template in templates],
        "x",
        "<",
        "&#",
    ]
    assert (
        len(
            extract_batch_texts(
                ["".join(rng.choices(fragments, k=30)) for _ in range(3_000)], model
            )
        )
        == 3_000
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_batch_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


def test_removes_boilerplate_even_when_longer_than_article(model):
    containers = [
        "aside",
        "footer",
        "form",
        "div class=ad",
        "div class=cookie",
        "div class=sidebar",
        "div id=comments",
    ]
    articles = {
        ARTICLE_HTML: ARTICLE_TEXT,
        f"<p>{FIRST_PARAGRAPH}</p>": FIRST_PARAGRAPH,
        "<h1>Late</h1><p>No news.</p>": "Late\n\nNo news.",
    }
    expected = {}
    for container, n_paragraphs, article in product(containers, (1, 4, 30), articles):
        boilerplate = f"<{container}>{f'<p>{READER_COMMENT}</p>' * n_paragraphs}</{container.split()[0]}>"
        for layout in (
            "<article>{0}{1}</article>",
            "<main>{0}</main>{1}",
            "{1}<div class=content>{0}</div>",
        ):
            expected[
                f"<nav>{MENU_HTML}</nav>" + layout.format(article, boilerplate)
            ] = articles[article]
    assert extract_batch_texts(list(expected), model) == list(expected.values())


def test_keeps_article_text_containing_boilerplate_keywords(model):
    page = f"""<nav>{MENU_HTML}</nav><article><h1>Comments</h1><p>{FIRST_PARAGRAPH}<section id=side-effects><h2>Side effects</h2>
        <p>{SECOND_PARAGRAPH}</section><h2 id=Related_work>2. Related work</h2><table><tr><th>Comments<td>{READER_COMMENT}</table>
        <div id=newsletter><h3>Newsletter</h3><p>{FIRST_PARAGRAPH}</div></article>"""
    blocks = [
        "Comments",
        FIRST_PARAGRAPH,
        "Side effects",
        SECOND_PARAGRAPH,
        "2. Related work",
        "Comments",
        READER_COMMENT,
    ]
    assert extract_batch_texts([page], model) == ["\n\n".join(blocks)]


def test_accuracy_on_held_out_layouts(model):
    pages, expected_texts = zip(*generate_synthetic_pages(300, seed=99))
    actual, expected = (
        Counter(
            (page_index, word)
            for page_index, text in enumerate(texts)
            for word in text.split()
        )
        for texts in (extract_batch_texts(pages, model), expected_texts)
    )
    assert (actual & expected).total() > 0.98 * max(actual.total(), expected.total())


def test_extracts_exact_article_from_every_sample_page(spark, large_tables):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = [
        (*row.values(), get_article_text(row["html"]))
        for row in read_sample_table(large_tables, "pages").to_pylist()
    ]
    assert bag(page_main_text(spark, large_tables)) == Counter(
        (n, url, text, len(text)) for n, url, _, text in pages
    )


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (ARTICLE_HTML, ARTICLE_TEXT),
        (ARTICLE_HTML, ARTICLE_TEXT),
    ]
    cases.append(("<div>" * 20_000 + f"<article>{ARTICLE_HTML}", ARTICLE_TEXT))
    cases.append(
        (
            f"<nav>{MENU_HTML}</nav><article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000,
            "\n\n".join([FIRST_PARAGRAPH] * 30_000),
        )
    )
    result = extract_main_text(
        with_conflicting_columns(create_df(spark, "html string, text string", cases)),
        model,
    ).toArrow()
    assert result["text"].to_pylist() == [text for _, text in cases]
    assert preserves_conflicting_columns(result)


def test_custom_labels_determine_main_text(spark):
    page = LAYOUTS["landmarks"]
    rows = [(page + " " * n, FIRST_PARAGRAPH if n % 2 else None) for n in range(90)]
    labelled_df = create_df(spark, "html string, wanted string", rows)
    assert extract_batch_texts(
        [page], train_extractor(labelled_df, composed=0, label_column="wanted")
    ) == [FIRST_PARAGRAPH]


def test_select_best_subtree_matches_brute_force():
    rng = random.Random(2)
    for _ in range(100):
        parents, log_odds = [0, *[rng.randrange(n) for n in range(1, 8)]], [
            rng.gauss(0, 2) for _ in range(8)
        ]
        masks = product([False, True], repeat=8)
        valid_masks = [
            mask
            for mask in masks
            if all(mask[parent] >= selected for parent, selected in zip(parents, mask))
        ]
        assert tuple(select_best_subtree(parents, log_odds)) == max(
            valid_masks, key=lambda mask: np.dot(mask, log_odds)
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(3).random((6, 6_000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[3] > 0.25)
    trees = BoostedTrees.fit(features[:, :4_000], labels[:4_000])
    assert ((trees.log_odds(features[:, 4_000:]) > 0) == labels[4_000:]).mean() > 0.97
