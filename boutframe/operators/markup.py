"""Lenient HTML parser that tolerates malformed markup as browsers do.

This is the only per-page processing done in Python, because Spark's built-in XML functions require well-formed
input. A site's pages come from a few templates, so the element tree is cached per tag sequence and most pages
cost little more than a single regex split.
"""

import html
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import compress
from typing import NamedTuple
from weakref import proxy

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+"""
_TOKEN = re.compile(
    rf"""(<(?: /[^>]*+>?
             | (?=[sStT])((?i:script|style|title|textarea))(?=[\s/>]){_TAG_BODY}>  # holds no elements
             | [a-zA-Z]{_TAG_BODY}>?
             | !--(?:-?>|.*?(?:-->|\Z))
             | [!?][^>]*+>?
        ))(?(2)(.*?)(?=</(?i:\2)[\s/>]|\Z))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(
    r"&(?:#\w+;?|[a-zA-Z0-9]++;|(?:amp|lt|gt|quot|nbsp)(?![\w=]))"
)  # skips "&copy=1" in a URL
_LONG_REFERENCE = re.compile(
    r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*"
)  # eight digits already exceed the Unicode range
_SELECTOR_STEP = re.compile(r"([\w-]*)(?:#([\w-]+))?(?:\.([\w-]+))?(:first-child)?")

_MAX_CACHED_TAGS = 2_000  # longer pages are list pages, whose layouts rarely repeat

# Element categories from the HTML standard.
_VOID_TAGS = "area base br col embed hr img input link meta source track wbr".split()
_BLOCK_TAGS = (
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section ul"
).split()
_TABLE_SECTION_TAGS = {"caption", "tbody", "tfoot", "thead"}
_CELL_TAGS = {"td", "th"}
_SCOPE_TAGS = {"button", "caption", "table", *_CELL_TAGS}
BLOCK_LEVEL_TAGS = {
    "body",
    "dd",
    "dt",
    "html",
    "li",
    "tr",
    *_BLOCK_TAGS,
    *_TABLE_SECTION_TAGS,
    *_SCOPE_TAGS,
}

# Maps a start tag to pairs of (elements it implicitly closes, scope boundaries that stop the search for them).
_PARAGRAPH = ({"p"}, _SCOPE_TAGS)
_CELL = (_CELL_TAGS, {"table"})
_ROW = ({"tr"}, {"table"})
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, (_PARAGRAPH,)),
    **dict.fromkeys(_CELL_TAGS, (_CELL,)),
    **dict.fromkeys(
        _TABLE_SECTION_TAGS, (_CELL, _ROW, (_TABLE_SECTION_TAGS, {"table"}))
    ),
    **dict.fromkeys(("dd", "dt"), (({"dd", "dt"}, {"dl", *_SCOPE_TAGS}), _PARAGRAPH)),
    "a": (({"a"}, _SCOPE_TAGS),),
    "li": (({"li"}, {"ol", "ul", *_SCOPE_TAGS}), _PARAGRAPH),
    "option": (({"option"}, {"select"}),),
    "table": (({"table"}, {"caption", *_CELL_TAGS}), _PARAGRAPH),
    "tr": (_CELL, _ROW),
}
# Scope boundaries for end tags. Inline elements are not listed; their end tags never close an open block.
_END_TAG_SCOPES = {
    **dict.fromkeys(BLOCK_LEVEL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(("table", "tr", *_CELL_TAGS, *_TABLE_SECTION_TAGS), {"table"}),
    "li": {"ol", "ul", *_SCOPE_TAGS},
}


class Tag(NamedTuple):
    """The structural properties of a tag. Comments and other non-element tokens have an empty name."""

    name: str = ""
    is_end: bool = False
    identifier: str | None = None
    classes: tuple[str, ...] = ()
    colspan: int = 1


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's tags from index ``start`` up to index ``end``."""

    tag: Tag
    parent: "Element | None"
    start: int
    end: int
    is_first_child: bool


class _OpenElements:
    """The stack of open elements, with depths indexed by tag name to avoid scanning the stack."""

    def __init__(self, root: Element):
        self.stack = [root]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)

    def push(self, element: Element) -> None:
        self._depths[element.tag.name].append(len(self.stack))
        self.stack.append(element)

    def close(
        self, tag_names: Collection[str], scope_tags: Collection[str], end_index: int
    ) -> None:
        """Close the innermost open element in ``tag_names``, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tag_names)
        if depth and (
            depth == len(self.stack) - 1 or self._innermost(scope_tags) <= depth
        ):
            for element in self.stack[depth:]:
                element.end = end_index
                self._depths[element.tag.name].pop()
            del self.stack[depth:]

    def _innermost(self, tag_names: Collection[str]) -> int:
        return max(
            (depths[-1] for name in tag_names if (depths := self._depths.get(name))),
            default=0,
        )


class Layout:
    """The element tree for a tag sequence. ``holders`` stores the parent element of the text after each tag."""

    def __init__(self, tags: Sequence[Tag]):
        # Caching bound methods would create a reference cycle, keeping a large page's elements alive until a full GC.
        self.select, self.rows = (
            cache(partial(method, proxy(self)))
            for method in (Layout._select, Layout._rows)
        )
        self.tags = tags
        self.holders: list[Element] = []
        self.elements: list[Element | None] = [None] * len(tags)
        self.root = latest = Element(Tag(), None, -1, len(tags), False)
        open_elements = _OpenElements(self.root)
        for index, tag in enumerate(tags):
            if tag.is_end:
                open_elements.close(
                    (tag.name,), _END_TAG_SCOPES.get(tag.name, BLOCK_LEVEL_TAGS), index
                )
            elif tag.name:
                for tags_to_close, scope_tags in _IMPLIED_END_TAGS.get(tag.name, ()):
                    open_elements.close(tags_to_close, scope_tags, index)
                parent = open_elements.stack[-1]
                latest = self.elements[index] = Element(
                    tag, parent, index, index, is_first_child=latest is parent
                )
                if tag.name not in _VOID_TAGS:
                    latest.end = len(tags)
                    open_elements.push(latest)
            self.holders.append(open_elements.stack[-1])

    def _inside(self, containers: Sequence[Element]) -> list[Element]:
        descendants, max_end = [], 0
        for container in containers:
            descendants += filter(
                None, self.elements[max(container.start + 1, max_end) : container.end]
            )
            max_end = max(max_end, container.end)
        return descendants

    def _select(self, selector: str, container: Element) -> list[Element]:
        """Return the container's descendants that match the selector, in document order."""
        matches = [container]
        for tag_name, identifier, class_name, first_child in parse_selector(selector):
            matches = [
                element
                for element in self._inside(matches)
                if (not tag_name or element.tag.name == tag_name)
                and (not class_name or class_name in element.tag.classes)
                and (not identifier or element.tag.identifier == identifier)
                and (not first_child or element.is_first_child)
            ]
        return matches

    def _rows(self, table: Element) -> list[list[Element]]:
        """Return the table's cells grouped by row, excluding nested tables."""
        nested_elements = set(self._inside(self._select("table", table)))
        cells_by_row: dict[Element, list[Element]] = {}
        for cell in self._inside([table]):
            if cell.tag.name in _CELL_TAGS and cell not in nested_elements:
                cells_by_row.setdefault(cell.parent, []).append(cell)
        return list(cells_by_row.values())


class Page(NamedTuple):
    """A parsed page: its layout, the source of each tag and the text following each tag."""

    layout: Layout
    tags: list[str]
    texts: list[str]

    def text(self, element: Element) -> str:
        """Return the element's text content, with entities decoded and whitespace preserved."""
        fragments = self.texts[element.start : element.end]
        raw_text = "".join(fragments)
        return (
            "".join(map(decode_references, fragments)) if "&" in raw_text else raw_text
        )

    def cells(self, table: Element) -> list[list[tuple[str, str, int]]]:
        return [
            [(cell.tag.name, self.text(cell), cell.tag.colspan) for cell in row]
            for row in self.layout.rows(table)
        ]

    def attribute(self, element: Element, name: str) -> str | None:
        return _parse_attributes(_TAG.fullmatch(self.tags[element.start])[3]).get(name)


class PageReader:
    """HTML page parser with LRU caches for tags and layouts."""

    def __init__(self):
        self._tag = lru_cache(4096)(_parse_tag)
        self._layout = lru_cache(256)(Layout)

    def __reduce__(self) -> tuple:
        """Pickle as a new instance, so a reader sent to a task starts with empty caches."""
        return PageReader, ()

    def read(self, source: str) -> Page:
        tokens = _TOKEN.split(
            source.replace("\r\n", "\n").replace("\r", "\n")
            if "\r" in source
            else source
        )
        tags, tag_names, raw_texts, texts = (
            tokens[offset::4] for offset in (1, 2, 3, 4)
        )
        for index in compress(range(len(tags)), raw_texts):
            is_code = tag_names[index].lower() in ("script", "style")
            texts[index] = (
                html.escape(raw_texts[index]) if is_code else raw_texts[index]
            )
        build_layout = self._layout if len(tags) <= _MAX_CACHED_TAGS else Layout
        return Page(build_layout(tuple(map(self._tag, tags))), tags, texts)


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range code points of any length decode to U+FFFD."""
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_selector(selector: str) -> list[tuple[str | None, ...]]:
    """Parse a descendant selector into steps of the form ``tag#id.class:first-child``, each part optional."""
    steps = [_SELECTOR_STEP.fullmatch(step) for step in selector.split()]
    if not steps or None in steps:
        raise ValueError(f"Unsupported selector: {selector!r}")
    return [step.groups() for step in steps]


def _parse_attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, *value in _ATTRIBUTE.findall(source):
        attributes.setdefault(
            name.lower(),
            _ENTITY.sub(lambda entity: decode_references(entity[0]), "".join(value)),
        )
    return attributes


def _parse_tag(source: str) -> Tag:
    if not (match := _TAG.fullmatch(source)):
        return Tag()
    attributes = _parse_attributes(match[3])
    raw_colspan = attributes.get("colspan", "").strip()
    colspan = (
        int(min(max(float(raw_colspan), 1), 2**31 - 1))
        if raw_colspan.isdecimal()
        else 1
    )
    classes = tuple(attributes.get("class", "").split())
    return Tag(match[2].lower(), bool(match[1]), attributes.get("id"), classes, colspan)
