"""Tokenise a web page into tags and text runs, each annotated with the features used to score it."""

import re
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

from boutframe.llm.scripts import UNSPACED_SCRIPT_RANGES
from boutframe.operators.markup import (
    BLOCK_LEVEL_TAGS,
    Element,
    Page,
    decode_references,
)

BLOCK_TAGS = BLOCK_LEVEL_TAGS - {"button"} | {
    "center",
    "dialog",
    "figcaption",
    "legend",
    "summary",
}

# Elements whose content is not rendered as text, and elements whose HTML semantics indicate boilerplate.
_INVISIBLE_TAGS = {
    "audio",
    "button",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
# Class and id keywords, and ARIA roles, that sites commonly use to mark boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|discussion"
    r"|foot(er)?|login|masthead|menu|modal|nav(bar|igation)?|newsletter|notice|pagination|popup|promo|recommend\w*"
    r"|related|repl(y|ies)|share|sharing|side(bar)?|signup|social|sponsor\w*|subscribe|toolbar|topbar|trending|widget"
    r")(?![a-z])"
)
# Boilerplate keywords that are also common words, and so may name an article section.
_TOPIC_NAME = re.compile(
    r"alert|consent|copyright|disclaimer|discussion|foot|notice|recommend\w*|related|side|social"
)
# Modifier classes such as "has-sidebar" describe an element without identifying its role.
_MODIFIER = re.compile(
    r"(?:^|[-_])(?:has|with|without|no)[-_].*|^(?:category|tag)[-_].*"
)
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_BOILERPLATE_ROLE = re.compile(
    r"""\srole=["']?(alert|banner|complementary|contentinfo|dialog|navigation|search)""",
    re.I,
)
_HIDDEN = re.compile(
    r"""\s(hidden\s*/?>|hidden=|aria-hidden=["']?true|style=["'][^"']*display:\s*none)""",
    re.I,
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NAME_WORD = re.compile(r"[^\W_]+")
_UNSPACED_CHARACTER = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]")
_BOILERPLATE_CONTEXTS = {"furniture", "suspect"}


class Token(NamedTuple):
    """A tag (``text`` is None) or the text between two tags."""

    setting: str
    """The token's context: ``furniture``, ``suspect``, ``outside``, ``link``, ``plain`` or ``within``.

    ``furniture`` is boilerplate by tag or role, ``suspect`` is likely boilerplate by class or id, and ``outside`` is
    outside the inferred article. Every tag between the article's first and last words is ``within``, regardless of
    the element it opens or closes.
    """
    name: str
    """The tag name. For text, the enclosing element's tag name and first class, joined by a dot.

    Suspect text uses the matched boilerplate keyword instead, so that each keyword gets its own weight.
    """
    block: int
    text: str | None = None
    words: int = 0


class TokenisedPage(NamedTuple):
    tokens: list[Token]
    marks_article: bool


def tokenise(page: Page) -> TokenisedPage:
    """Return the visible tokens in document order.

    Tags nested inside boilerplate are skipped, so that each boilerplate region is penalised as a single unit. No
    feature depends on an element's share of the page, so extra comments or menus never change the article's features.
    """
    layout = page.layout
    elements = list(dict.fromkeys(layout.holders))
    text_runs = zip(layout.holders, page.texts, strict=True)
    offsets = [
        0,
        *accumulate(
            0 if container.tag.name in _INVISIBLE_TAGS else len(text)
            for container, text in text_runs
        ),
    ]
    text_lengths = {
        element: offsets[element.end] - offsets[max(element.start, 0)]
        for element in elements
    }
    wrappers = _find_article_wrappers(page, text_lengths)
    contexts = _classify_elements(page, elements, wrappers)
    article = _infer_article_element(page, contexts, text_lengths)
    article_range = (
        _find_article_range(article, elements, contexts)
        if article
        else range(len(page.texts))
    )
    if article and any(
        contexts[element] == "suspect" and element.start in article_range
        for element in elements
    ):
        contexts = _classify_elements(page, elements, wrappers, article_range)

    tokens = []
    paragraph_blocks = []
    block = 0
    prev_container = layout.root
    suspect_keyword = ""
    for index, (tag, container, text) in enumerate(
        zip(layout.tags, layout.holders, page.texts, strict=True)
    ):
        context = contexts[container]
        if context in ("plain", "link") and index not in article_range:
            context = "outside"
        elif context == "suspect" and contexts[container.parent] != "suspect":
            suspect_keyword = next(
                iter(_find_boilerplate_words(container, in_article=False)),
                container.tag.name,
            )
        adjacent_contexts = {contexts[prev_container], contexts[container]}
        if tag.name and "unseen" not in adjacent_contexts:
            block += tag.name in BLOCK_TAGS
            if not tag.is_end and (tag.name == "p" or tag.name in _HEADINGS):
                paragraph_blocks.append(block)
            if not adjacent_contexts <= _BOILERPLATE_CONTEXTS:
                tokens.append(
                    Token(
                        min(adjacent_contexts & _BOILERPLATE_CONTEXTS, default=context),
                        tag.name,
                        block,
                    )
                )
        if context != "unseen" and (text := " " + text if tag.name == "br" else text):
            text = decode_references(text)
            name = (
                suspect_keyword
                if context == "suspect"
                else ".".join((container.tag.name, *container.tag.classes[:1]))
            )
            tokens.append(Token(context, name, block, text, _count_words(text)))
        prev_container = container
    if not article:
        return TokenisedPage(tokens, False)
    return TokenisedPage(
        list(_mark_running_text(tokens, paragraph_blocks)),
        article.tag.name in ("article", "main"),
    )


def _mark_running_text(
    tokens: Sequence[Token], paragraph_blocks: Collection[int]
) -> Iterator[Token]:
    """Relabel tags inside the article as ``within``, and links inside a paragraph or sentence as ``plain``."""
    prose_blocks = {
        token.block for token in tokens if token.setting == "plain" and token.words
    } | set(paragraph_blocks)
    tokens = [
        (
            token._replace(setting="plain")
            if token.setting == "link" and token.block in prose_blocks
            else token
        )
        for token in tokens
    ]
    text_indices = [
        i for i, token in enumerate(tokens) if token.words and token.setting == "plain"
    ] or [0]
    for i, token in enumerate(tokens):
        yield (
            Token("within", token.name, token.block)
            if token.text is None and text_indices[0] < i < text_indices[-1]
            else token
        )


def _count_words(text: str) -> int:
    return len(
        (text if text.isascii() else _UNSPACED_CHARACTER.sub(" x ", text)).split()
    )


def _find_article_range(
    article: Element, elements: Sequence[Element], contexts: dict[Element, str]
) -> range:
    """Return the article's tag index range, spanning all ``article`` elements with the same ancestor path."""
    parts = [
        element
        for element in elements
        if element.tag.name == "article" and contexts[element] == "plain"
    ]
    if article.tag.name != "article" or len(parts) < 2 or contexts[article] != "plain":
        return range(article.start, article.end)
    path_hashes: dict[Element, int] = {}
    for element in filter(attrgetter("parent"), elements):
        path_hashes[element] = hash(
            (path_hashes.get(element.parent), element.tag.name, element.tag.classes)
        )
    parts = [
        part
        for part in parts
        if path_hashes.get(part.parent) == path_hashes.get(article.parent)
    ]
    return range(parts[0].start, parts[-1].end)


def _classify_elements(
    page: Page,
    elements: Sequence[Element],
    wrappers: Collection[Element],
    article_range: range = range(0),
) -> dict[Element, str]:
    """Map each element to its context, or to ``unseen`` if it is not visible. Children inherit the context."""
    contexts = {page.layout.root: "plain"}
    in_article = set()
    nested_articles = set(
        _find_by_tag(page, "article article")
    )  # The HTML convention for marking up user comments
    for element in elements:
        if element.parent is None:
            continue
        name = element.tag.name
        raw_tag = page.tags[element.start]
        context = contexts[element.parent]
        if name in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        is_hidden = name not in ("html", "body") and _HIDDEN.search(raw_tag)
        if is_hidden or name in _INVISIBLE_TAGS and not raw_tag.endswith("/>"):
            context = "unseen"
        elif context in ("furniture", "unseen"):
            pass
        elif (
            _is_boilerplate(name, raw_tag, element in in_article)
            and element not in wrappers
        ):
            context = "furniture"
        elif context != "suspect":
            keywords = (
                _find_boilerplate_words(element, element in in_article)
                if "=" in raw_tag
                else []
            )
            is_section = (
                keywords
                and element.start in article_range
                and _is_topic_name(page, element, keywords)
            )
            if (
                keywords and not is_section or element in nested_articles
            ) and element not in wrappers:
                context = "suspect"
            elif name == "a" and element.parent.tag.name != "h1":
                context = "link"
        contexts[element] = context
    return contexts


def _is_boilerplate(name: str, raw_tag: str, in_article: bool) -> bool:
    """Return whether the tag name or role marks boilerplate. An article's header is exempt: it holds the headline."""
    if name in _BOILERPLATE_TAGS or name == "header" and not in_article:
        return True
    return (
        "=" in raw_tag
        and name not in ("html", "body", "main")
        and bool(_BOILERPLATE_ROLE.search(raw_tag))
    )


def _find_boilerplate_words(element: Element, in_article: bool) -> list[str]:
    """Return the boilerplate keywords in an element's id and classes."""
    tag = element.tag
    if tag.name in ("html", "body", "main"):
        return []
    hyphenated = (
        _CAMEL_CASE_BOUNDARY.sub("-", name).lower()
        for name in (tag.identifier or "", *tag.classes)
    )
    names = " ".join(_MODIFIER.sub("", name) for name in hyphenated)
    return [match[0] for match in _BOILERPLATE_NAME.finditer(names)] + (
        [] if in_article else _HEADER_NAME.findall(names)
    )


def _is_topic_name(page: Page, element: Element, keywords: Sequence[str]) -> bool:
    """Whether such words say what a part of the story is about, as ``side-effects`` and ``market-share`` do.

    They do if they are everyday words in an id or on a section, or part of a longer id that repeats the heading.
    """
    tag = element.tag
    leading_elements = page.layout.holders[
        element.start : min(element.start + 2, element.end)
    ]
    heading = next(
        (
            candidate
            for candidate in leading_elements
            if candidate.tag.name in _HEADINGS
        ),
        None,
    )
    id_words = _NAME_WORD.findall(
        _CAMEL_CASE_BOUNDARY.sub(" ", tag.identifier or "").lower()
    )
    all_in_id = set(keywords) <= set(id_words)
    if all(map(_TOPIC_NAME.fullmatch, keywords)):
        return all_in_id or tag.name == "section" or heading is not None
    return bool(
        heading
        and all_in_id
        and len(id_words) > 1
        and id_words == _NAME_WORD.findall(page.text(heading).lower())
    )


def _find_article_wrappers(
    page: Page, text_lengths: dict[Element, int]
) -> set[Element]:
    """Return the elements that wrap the main content, even if their names suggest boilerplate.

    These are an ``article`` with a headline and its ancestors, common ancestors of a headline and the longest
    paragraph, and a form containing that paragraph and a subheading, since some sites wrap every page in a form.
    """
    paragraph_ancestors = _find_ancestors(paragraphs := _find_by_tag(page, "p"))
    longest_p_ancestors = _find_ancestors(sorted(paragraphs, key=text_lengths.get)[-1:])
    headline_ancestors = _find_ancestors(_find_by_tag(page, "h1"))
    articles = {
        element
        for element in headline_ancestors & paragraph_ancestors
        if element.tag.name == "article"
    }
    forms = {
        element
        for element in _find_ancestors(_find_by_tag(page, "h2"))
        if element.tag.name == "form"
    }
    return (
        articles
        | _find_ancestors(articles)
        | longest_p_ancestors & (forms if articles else forms | headline_ancestors)
    )


def _infer_article_element(
    page: Page, contexts: dict[Element, str], text_lengths: dict[Element, int]
) -> Element | None:
    """Return an ``article`` with a headline, falling back to the largest one unless it is a teaser, then to ``main``.

    Without such markup, use the innermost ancestor of the page's only headline that has more text than any single
    paragraph. A teaser is a candidate that lies outside that ancestor and is shorter than it.
    """

    def find_plain(name: str) -> list[Element]:
        return [
            element
            for element in _find_by_tag(page, name)
            if contexts[element] == "plain"
        ]

    headline_ancestors = _find_ancestors(headlines := find_plain("h1"))
    candidates = find_plain("article") or find_plain("main")
    explicit = max(
        candidates,
        key=lambda element: (element in headline_ancestors, text_lengths[element]),
        default=None,
    )
    if explicit in headline_ancestors or len(headlines) != 1:
        return explicit
    text_runs = zip(map(contexts.get, page.layout.holders), page.texts, strict=True)
    max_length = max(
        [
            *(len(text) for context, text in text_runs if context == "plain"),
            *map(text_lengths.get, find_plain("p")),
        ]
    )
    containers = (
        element
        for element in headline_ancestors
        if element.tag.name not in ("body", "header", "html", "section")
    )
    inferred = max(
        (element for element in containers if text_lengths[element] > max_length),
        key=attrgetter("start"),
        default=None,
    )
    is_teaser = (
        explicit
        and inferred
        and inferred not in _find_ancestors([explicit])
        and text_lengths[explicit] < text_lengths[inferred]
    )
    return inferred if is_teaser or not explicit else explicit


def _find_by_tag(page: Page, selector: str) -> list[Element]:
    return page.layout.select(selector, page.layout.root)


def _find_ancestors(elements: Collection[Element]) -> set[Element]:
    """Return all ancestors of the given elements, excluding the root."""
    ancestors = set()
    for element in elements:
        while (element := element.parent).parent and element not in ancestors:
            ancestors.add(element)
    return ancestors
