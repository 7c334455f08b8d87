"""Extract raw strings from an HTML page.

This is the only extraction step that cannot use Spark built-ins, because the XPath functions reject ordinary
HTML. Trimming, casting, fallbacks and filtering are handled in ``operators.extraction``.

HTML parsing is the most expensive part of every crawl job. Tokenizing with a single regex and decoding entities
and attributes lazily is more than twice as fast as ``html.parser``.
"""

import re
from html import unescape

# HTML void elements, which never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each table tag to the open tags it implicitly closes, innermost first, when their end tags are omitted.
IMPLIED_END_TAGS = {
    "table": (),
    "tr": ("td", "th", "tr"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
TEXT = "#text"
COMMENT = "#comment"

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TOKEN = re.compile(
    rf"""( (?: [^<]++ | <(?![a-z/!?]) )++ )                          # a run of text
       | <( (script|style)(?=[\s/>]) | /?[a-z][^\s/>]*+ )            # a start or end tag ...
         ({_TAG_REST}) >? (?(3) (.*?) (?=</\3[\s/>]|\Z) )            # ... its attributes, and a script's code
       | <!--(?:-?>|.*?(?:--!?>|\Z)) | <[^>]*+>?                     # a comment or a declaration""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Numeric entities this long can make ``unescape`` raise. Browsers render them as a replacement character.
OVERSIZED_ENTITY = re.compile(r"&#[0-9]{100,};?")


class Page:
    """A parsed HTML page. Element, comment and text nodes are identified by their index in document order.

    Node 0 is the root. An end tag closes the nearest matching open element and its descendants. A new
    cell or row implicitly closes the open one in the same table.
    """

    def __init__(self, html: str | None):
        self._nodes = nodes = [("#page", "", None)]
        self._ends = ends = {}
        open_nodes, open_tags, open_table_tags = [0], ["#page"], ["#page"]

        def close_element(target_tag: str) -> None:
            closed_tag = None
            while closed_tag != target_tag:
                closed_tag, ends[open_nodes.pop()] = open_tags.pop(), len(nodes)
                if closed_tag in IMPLIED_END_TAGS:
                    open_table_tags.pop()

        for text, tag, _, attributes, raw_text in TOKEN.findall(
            OVERSIZED_ENTITY.sub("&#xFFFD;", html or "")
        ):
            parent, tag = open_nodes[-1], tag.lower()
            if not tag:
                if text and nodes[-1][0] == TEXT and nodes[-1][2] == parent:
                    text = nodes.pop()[1] + text
                nodes.append((TEXT if text else COMMENT, text, parent))
            elif tag[0] != "/":
                if tag in IMPLIED_END_TAGS:
                    while open_table_tags[-1] in IMPLIED_END_TAGS[tag]:
                        close_element(open_table_tags[-1])
                    open_table_tags.append(tag)
                    parent = open_nodes[-1]
                if tag not in VOID_TAGS:
                    open_nodes.append(len(nodes))
                    open_tags.append(tag)
                nodes.append((tag, attributes, parent))
                if raw_text:
                    nodes.append((TEXT, raw_text.replace("&", "&amp;"), open_nodes[-1]))
            elif tag[1:] == open_tags[-1] or tag[1:] in open_tags:
                close_element(tag[1:])
        ends.update(dict.fromkeys(open_nodes, len(nodes)))

    def find(self, tag: str, inside: int = 0) -> list[int]:
        """Find all descendants of ``inside`` with the given tag. Searches the whole page by default."""
        descendants = enumerate(self._nodes[inside + 1 : self._end(inside)], inside + 1)
        return [node for node, (node_tag, _, _) in descendants if node_tag == tag]

    def is_element(self, node: int | None) -> bool:
        """Check whether the node exists and is neither text nor a comment."""
        return (
            node is not None
            and node < len(self._nodes)
            and self._nodes[node][0] not in (TEXT, COMMENT)
        )

    def text(self, element: int) -> str:
        """Return all text inside an element, concatenated without separators."""
        subtree = self._nodes[element : self._end(element)]
        return "".join([unescape(source) for tag, source, _ in subtree if tag == TEXT])

    def attributes(self, node: int) -> dict[str, str]:
        """Return attributes by lowercase name, keeping the first of any duplicates. Empty for non-elements."""
        matches = (
            ATTRIBUTE.findall(self._nodes[node][1]) if self.is_element(node) else []
        )
        return {
            name.lower(): unescape(double or single or unquoted)
            for name, double, single, unquoted in reversed(matches)
        }

    def parent(self, node: int) -> int | None:
        """Return the parent node, or None for the root."""
        return self._nodes[node][2]

    def sibling(self, node: int, offset: int) -> int | None:
        """Return the sibling ``offset`` positions after ``node``, or None if there is none."""
        parent = self.parent(node)
        for _ in range(offset):
            node = self._end(node)
            if parent is None or node == self._end(parent):
                return None
        return node

    def _end(self, node: int) -> int:
        return self._ends.get(node, node + 1)


def pick_cells(page: Page) -> dict:
    """Extract the text of every ``td`` cell."""
    return {"cells": [page.text(cell) for cell in page.find("td")]}


def pick_first_hit(page: Page) -> dict:
    """Extract the ``href`` of the first link in the first result cell, with no fallback to later cells or links."""
    for cell in page.find("td"):
        if "result_text" in page.attributes(cell).get("class", "").split():
            links = page.find("a", inside=cell)
            return {"href": page.attributes(links[0]).get("href") if links else None}
    return {"href": None}


def pick_marked_spans(page: Page) -> dict:
    """Extract the page title and the text of each span with an ``itemprop`` or ``id`` attribute."""
    spans = []
    for span in page.find("span"):
        attrs = page.attributes(span)
        if "itemprop" in attrs or "id" in attrs:
            spans.append((attrs.get("itemprop"), attrs.get("id"), page.text(span)))
    return {
        "page_title": next(map(page.text, page.find("title")), None),
        "spans": spans,
    }


def pick_headings(page: Page) -> dict:
    """Extract each ``h2``'s text, plus the star image's alt text and review body at their expected positions."""
    headings = []
    for heading in page.find("h2"):
        stars = page.attributes(heading + 3).get("alt")
        body = page.sibling(page.parent(heading), 2)
        headings.append(
            (
                page.text(heading),
                stars,
                page.text(body) if page.is_element(body) else None,
            )
        )
    return {"headings": headings}
