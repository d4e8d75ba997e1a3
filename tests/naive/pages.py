"""Reference page parsers that build a DOM tree with the standard library's HTML parser."""

import re
import unicodedata
from functools import cache
from html.parser import HTMLParser

IMPLIED_END_TAGS = {
    "p": ["p"],
    "li": ["p", "li"],
    "td": ["p", "td", "th"],
    "th": ["p", "td", "th"],
    "tr": ["p", "td", "th", "tr"],
}
CONTAINERS = {"table", "ul", "div", "article"}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def children(self):
        return [item for item in self.content if isinstance(item, Node)]

    def descendants(self):
        return [
            node for child in self.children() for node in (child, *child.descendants())
        ]

    def tagged(self, tag):
        return [node for node in self.descendants() if node.tag == tag]

    def classed(self, class_name):
        return [
            node
            for node in self.descendants()
            if class_name in (node.attributes.get("class") or "").split()
        ]

    def identified(self, element_id):
        return [
            node
            for node in self.descendants()
            if node.attributes.get("id") == element_id
        ]

    def is_first_child(self):
        return self.parent.children()[0] is self

    def enclosing(self, tag):
        return (
            self.parent
            if self.parent is None or self.parent.tag == tag
            else self.parent.enclosing(tag)
        )

    def text(self):
        return "".join(
            item if isinstance(item, str) else item.text() for item in self.content
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = self.open
        while node.parent and node.tag not in CONTAINERS:
            if node.tag in IMPLIED_END_TAGS.get(tag, []):
                self.open = node.parent
            node = node.parent
        node = Node(tag, dict(attrs), self.open)
        self.open.content.append(node)
        if tag not in ("br", "img", "meta"):
            self.open = node

    def handle_endtag(self, tag):
        if node := self.open if self.open.tag == tag else self.open.enclosing(tag):
            self.open = node.parent

    def handle_data(self, data):
        self.open.content.append(data)


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def get_latest_pages(pages):
    sorted_pages = sorted(
        (page for page in pages if page["html"] is not None), key=fetch_order
    )
    return {page["url"]: page for page in sorted_pages}


def fetch_order(page):
    return page["fetched_at"], page["fetch_id"]


def integer(text, bits=32):
    limit = 2 ** (bits - 1)
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", (text or "").strip())
        and -limit <= int(text) < limit
        else None
    )


def decimal(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", (text or "").strip())
        else None
    )


def extract_data_rows(table):
    rows = [
        row.children() for row in table.tagged("tr") if row.enclosing("table") is table
    ]
    texts = [
        [
            cell.text().strip()
            for cell in row
            for _ in range(int(cell.attributes.get("colspan", 1)))
        ]
        for row in rows
    ]
    width = max(map(len, texts), default=0)
    has_data = [any(cell.tag == "td" for cell in row) for row in rows]
    return [
        cells + [None] * (width - len(cells))
        for cells, keep in zip(texts, has_data, strict=True)
        if keep
    ]


def card_links(html):
    return [
        node.attributes.get("href") for node in tree(html).classed("b-link_style_black")
    ]


def card_dates(html):
    items = [
        node.text().split(":")
        for node in tree(html).classed("b-list__box-list-item")
        if node.is_first_child()
    ]
    return [
        parts[1].replace("\n", "").strip() if len(parts) > 1 else None
        for parts in items
    ]


def fight_links(html):
    hrefs = [node.attributes.get("href") or "" for node in tree(html).tagged("a")]
    return [href for href in hrefs if "fight-details" in href]


def parse_statistics(html, table_number, newline_replacement):
    """Parse each data row of a table into per-fighter columns, skipping tables with too few columns."""
    names = "fighter kd sig_strike sig_strike_percent strike td td_percent sub_attempts pass rev".split()
    rows = []
    for table in tree(html).tagged("table")[table_number - 1 : table_number]:
        for cells in (
            cells for cells in extract_data_rows(table) if len(cells) >= len(names)
        ):
            rows.append(row := {})
            for name, cell in zip(names, cells, strict=False):
                side_values = (
                    []
                    if cell is None
                    else [
                        part.replace("\n", newline_replacement).strip()
                        for part in cell.split("  ", 1)
                    ]
                )
                for side, text in zip((1, 2), [*side_values, None, None], strict=False):
                    column = f"fighter_{side}_{name}"
                    if name == "fighter":
                        row[column] = text
                    elif name.endswith("percent"):
                        percent = decimal((text or "").replace("%", "", 1))
                        row[column] = None if percent is None else percent * 0.01
                    elif name in ("sig_strike", "strike", "td"):
                        landed, _, attempts = (text or "").partition(" of ")
                        row[f"{column}_landed"], row[f"{column}_attempts"] = integer(
                            landed
                        ), integer(attempts)
                    else:
                        row[column] = integer(text)
    return rows


def totals(html):
    return next(iter(parse_statistics(html, 1, "")), None)


def detail_items(html):
    pairs = []
    for block in filter(
        Node.is_first_child, tree(html).classed("b-fight-details__text")
    ):
        for item in block.tagged("i"):
            label, _, value = item.text().replace("\n", "").strip().partition(":")
            if value.strip():
                pairs.append(
                    (re.sub(r"[\s/]", "_", label.lower(), count=1), value.strip())
                )
    return pairs


def details(html):
    page = tree(html)
    fields = dict(reversed(detail_items(html)))
    titles = page.classed("b-fight-details__fight-title")
    if "round" not in fields or not titles:
        return None
    persons_text = "".join(
        node.text() for node in page.classed("b-fight-details__persons")[:1]
    )
    result = next(
        (char for char in persons_text if unicodedata.category(char) == "Lu"), None
    )
    return {
        "finish_method": fields.get("method"),
        "round_finished": integer(fields["round"]),
        "finish_time": fields.get("time"),
        "time_format": fields.get("time_format"),
        "referee": fields.get("referee"),
        "fighter_1_res": result,
        "fighter_2_res": {"W": "L", "L": "W"}.get(result, "D"),
        "weight_class": titles[0].text().replace("\n", "").strip(),
    }


@cache
def summary(html):
    return totals(html) and details(html) and totals(html) | details(html)


def parse_rounds(html):
    return (
        [row | details(html) for row in parse_statistics(html, 2, " ")]
        if details(html)
        else []
    )


def fight_failure_reason(page):
    if page is None:
        return "no_page"
    checks = {
        "no_table": tree(page["html"]).tagged("table"),
        "bad_table": totals(page["html"]),
        "no_details": details(page["html"]),
    }
    return next((reason for reason, result in checks.items() if not result), None)


def card_failure_reason(page):
    if page is None:
        return "no_page"
    return (
        "no_date"
        if not card_dates(page["html"])
        else None if fight_links(page["html"]) else "no_links"
    )


def search_hits(html):
    return [
        anchor
        for content in tree(html).identified("page-content")[:1]
        for anchor in content.tagged("a")
    ]


def profile_links(fighter, search_pages):
    url = "https://odds.example/search?query=" + "+".join(fighter.split())
    return [
        {
            "fighter": fighter,
            "search_url": url,
            "link_pos": position,
            "profile_url": f"https://odds.example{href}",
        }
        for position, anchor in enumerate(
            search_hits(search_pages.get(url, {}).get("html")), 1
        )
        if anchor.text() == fighter
        and (href := anchor.attributes.get("href")) is not None
    ]


def odds_table(html):
    node = tree(html)
    for name in (
        "flex-section",
        "flex-content-wrap",
        "page-wrapper",
        "page-container",
        "team-stats-container",
    ):
        if not (
            matches := (
                node.classed(name) if name.startswith("flex") else node.identified(name)
            )
        ):
            return None
        node = matches[0]
    return node if node.tag == "table" else next(iter(node.tagged("table")), None)


def profile_listings(html):
    """Return the listings on a profile page, or None if its odds table is missing or malformed."""
    if not (table := odds_table(html)) or len(rows := extract_data_rows(table)) % 3:
        return None
    rows = [[cell or None for cell in (*row, None, None)] for row in rows]
    return [
        {
            "card": card[0],
            "fighter_a": a[0],
            "fighter_a_odds": a[2],
            "fighter_b": b[0],
            "fighter_b_odds": b[2],
        }
        for card, a, b in zip(rows[::3], rows[1::3], rows[2::3], strict=True)
    ]


def refreshed_odds(fighter_fights, odds_raw, search_pages, profile_pages):
    latest_date = max(row["fight_date"] for row in fighter_fights if row["fight_date"])
    searches, profiles, merged = (
        get_latest_pages(search_pages),
        get_latest_pages(profile_pages),
        list(odds_raw),
    )
    for fighter in {
        row["fighter"] for row in fighter_fights if row["fight_date"] == latest_date
    } - {None}:
        urls = [hit["profile_url"] for hit in profile_links(fighter, searches)]
        parsed_profiles = [
            profile_listings(profiles[url]["html"]) if url in profiles else None
            for url in urls
        ]
        if None not in parsed_profiles:
            merged += [listing for listings in parsed_profiles for listing in listings]
    return [dict(items) for items in {frozenset(row.items()) for row in merged}]
