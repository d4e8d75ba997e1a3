"""Tests for the maximum subarray search against brute force, and for main text extraction from synthetic layouts."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boutframe.llm import html_extraction as extraction
from boutframe.operators.markup import PageReader
from tests.helpers import values
from tests.llm.made_up_text import generate_text

MENU = "<ul>" + "<li><a href=/>Home page</a>" * 6 + "</ul>"
FRAGMENTS = "<h1> </h1> <p> <article> </html> <div> </div> <nav> <br> <script> <svg/> x &#".split()
LAYOUTS = {
    "semantic": """<title>{noise}</title><header><h1>Site</h1>{menu}</header><div>{noise}</div><main><article>
        <header><h1>{0}</h1></header><p><b>{1}<br><aside>{noise}</aside><script>"</p>"</script><p>{2}</p>
        <form><label>Mail<input></label></form></article><section id=comments><article><p>{noise}</article></section>
        </main><footer>{noise}</footer>""",
    "named": """<body class=has-sidebar><div class=cookieNotice>{noise}</div><div id=nav>{menu}</div><div><h1>{0}</h1>
        <p>{1}</p><div class="ad-slot"><div><p>{noise}</div></div><p>{2}</p></div>
        <div class=comments><p>{noise}</div>""",
    "misnamed": """<div class=with-sidebar><h2>{0}</h2><p>{1}<p>{2}<div class=sidebar>{noise}</div></div>""",
    "tagged": """<article class=tag-social><h1>{0}</h1><p>{1}<p>{2}</article>"""
    + "<p class=reply>{noise}" * 9,
    "nameless": """<div><p>{noise}</div><div><div><h1>{0}</h1></div><p>{1}<p>{2}</div><div><p>{noise}</div>""",
    "nested": "<article><h1>{0}</h1><p>{1}<p>{2}</p><section>"
    + "<article><p>{noise}</article>" * 9,
    "divs": "<div>{menu}</div><div><h1>{0}</h1><div>{1}</div><div>{2}</div></div>"
    + "<p>{noise} {noise} {noise}" * 9,
    "sections": "<div><section><h1>{0}</h1><p>{1}</section><section><p>{2}</section></div><div>{noise}</div>",
    "bare": """<form><table><tr><td><div>Log in now</div>{menu}<td><div><h1>{0}</h1><p>{1}<p>{2}</div></table>
        <div><div>{menu}</div></div><div hidden>{noise}</div><div>All rights reserved</div></form>""",
}
BODY = generate_text(200, 7)
CHINESE = [f"这是第{numeral}段，它的文字之间没有空格。" for numeral in "一二三四五六"]
# Maps an article's inner HTML to the expected text blocks.
ARTICLES = {
    f'<h1>A title</h1><div class="entry-content has-share-buttons"><p>{BODY}</div>': [
        "A title",
        BODY,
    ],
    f"<p>{BODY}<p>See <a>five words are linked here</a><p>{BODY}": [
        BODY,
        "See five words are linked here",
        BODY,
    ],
    f"<p>{BODY}<p><a href=x>All linked</a></p>{MENU}<p>{BODY}": [
        BODY,
        "All linked",
        BODY,
    ],
    f"<h1>A title</h1><div><div><div><p>{BODY}</div></div></div>": ["A title", BODY],
    f"<p>{BODY}</p><div class=ad>Buy this now</div><p>The end.": [BODY, "The end."],
    "".join(f"<div>{paragraph}</div>" for paragraph in CHINESE): CHINESE,
}
NON_SEMANTIC_LAYOUT = "<div class=q1>{noise}</div><div class=q2><h2>{0}</h2><p>{1}<p>{2}</div><div class=q3>{noise}</div>"


def make_page(layout, seed):
    blocks = (
        generate_text(5, seed),
        generate_text(150, seed + 100),
        generate_text(130, seed + 200),
    )
    return layout.format(
        *blocks, menu=MENU, noise=generate_text(60, seed + 300)
    ), "\n".join(blocks)


def extract_main_text(html, weights=None):
    return extraction.select_main_text(
        extraction.parse_page(html, PageReader()).tokens, weights or {}
    )


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    totals = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[extraction.find_max_subarray(scores)]) == max(totals)


def test_max_subarray_returns_first_on_tie():
    assert extraction.find_max_subarray([-1, 2, 1, -9, 3, 0]) == slice(1, 3)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_default_weights_extract_article_from_common_layouts(layout):
    html, expected = make_page(LAYOUTS[layout], 1)
    assert extract_main_text(html) == expected


@pytest.mark.parametrize(
    "story",
    [
        "<article><h1>{0}</h1><p>{1}</article><div class=ad>{noise}</div><article><p>{2}</article>",
        "<div class=part><article><h1>{0}</h1><p>{1}</article></div><div class=part><article><p>{2}</article></div>",
        "<article><h1>{0}</h1><p>{1}<section id=discussion><p>{2}</section><div id=comments>{noise}</div></article>",
        "<article><h1>{0}</h1><div id=side-effects><p>{1}<span class=ad>{noise}</span></div><p>{2}</article>",
    ],
    ids=["siblings", "wrapped", "discussion", "side-effects"],
)
def test_extracts_all_parts_of_multipart_article(story):
    html, expected = make_page(
        "<nav>{menu}</nav>"
        + story
        + "<div id=discussion><article><p>{noise}</article></div>",
        1,
    )
    assert extract_main_text(html) == expected


@pytest.mark.parametrize("comments", [0, 8, 12, 500])
@pytest.mark.parametrize("headline", ["", "<h1>A title</h1>"])
def test_extracts_short_article_regardless_of_comment_count(headline, comments):
    html = f"<body><article>{headline}<p>{generate_text(40, 1)}</article><div>{f'<p>{generate_text(60, 2)}' * comments}</div>"
    assert extract_main_text(html) == ("A title\n" if headline else "") + generate_text(
        40, 1
    )


def test_prefers_non_semantic_main_content_over_teaser_article():
    html, expected = make_page(
        "<div><h1>{0}</h1><p>{1}<p>{2}</div><div><article><h2>Next</h2><p>{noise}</article></div>",
        1,
    )
    assert extract_main_text(html) == expected


def test_max_subarray_excludes_boilerplate_with_same_tags_as_content():
    layout = "<div><div><p>Log in now</div></div><div><p>{0}<p>{1}<p>{2}</div><div><div><p>All rights reserved</div>"
    html, expected = make_page(layout, 1)
    assert extract_main_text(html) == expected


def test_id_matching_its_heading_is_not_treated_as_boilerplate():
    html = f"<article><p>{generate_text(50, 1)}<div id=market-share><h2>Market share</h2><p>{generate_text(40, 2)}</div></article>"
    assert (
        extract_main_text(html)
        == f"{generate_text(50, 1)}\nMarket share\n{generate_text(40, 2)}"
    )


def test_learned_weights_override_boilerplate_class_name(table_of):
    layout = "<article><h1>{0}</h1><p>{1}<div class=widget><p>{2}</div><div class=promo><p>{noise}</div></article>"
    training_pages = [make_page(layout, seed) for seed in range(20)]
    weights = extraction.learn_weights(
        table_of(training_pages, html=pa.string(), text=pa.string())
    )
    html, expected = make_page(layout, 99)
    assert extract_main_text(html) != expected
    assert extract_main_text(html, weights) == expected


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert "<" not in extract_main_text("".join(fragments))


def test_decodes_html_entities_and_breaks_lines_only_at_block_elements():
    html = (
        "<p> a&amp;lt;\n <i>b</i>c&nbsp;&#233;<br>d<!-- x -->e </p><p></p><p>f &lt; g"
    )
    assert extract_main_text(html) == "a&lt; bc é de\nf < g"


def test_learned_weights_handle_non_semantic_layout(table_of):
    training_pages = [make_page(NON_SEMANTIC_LAYOUT, seed) for seed in range(60)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    weights = extraction.learn_weights(
        table_of(training_pages, html=pa.string(), text=pa.string())
    )
    html, expected = make_page(NON_SEMANTIC_LAYOUT, 99)
    assert extract_main_text(html) != expected
    assert extract_main_text(html, weights) == expected


def test_weights_learned_from_markup_generalise_to_unlabelled_pages_and_edge_cases(
    pages_of,
):
    cases = [
        make_page(layout, seed) for layout in LAYOUTS.values() for seed in range(10)
    ]
    cases += [
        (None, ""),
        ("", ""),
        (f"<nav>{generate_text(50, 1)}</nav>", ""),
        ("no tags", "no tags"),
    ]
    cases += [
        (f"<nav>{MENU}</nav><article>{inner}</article>", "\n".join(blocks))
        for inner, blocks in ARTICLES.items()
    ]
    cases += [("<header><h1>The name of the site</h1></header>", "")]
    cases += [("<div>" * 5_000 + "<p>a b" * 20_000, "\n".join(["a b"] * 20_000))]
    pages = pages_of([html for html, _ in cases])
    extracted = extraction.extract_main_text(
        pages, extraction.learn_weights(extraction.label_pages_from_markup(pages))
    )
    expected = [(page_id, text, len(text)) for page_id, (_, text) in enumerate(cases)]
    assert values(extracted, "page_id", "text", "n_chars") == expected


def test_empty_input_returns_no_rows(pages_of):
    pages = pages_of([])
    weights = extraction.learn_weights(extraction.label_pages_from_markup(pages))
    assert extraction.extract_main_text(pages, weights).collect() == []
