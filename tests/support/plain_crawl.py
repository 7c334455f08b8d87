"""Pure-Python reference implementation of the crawl rules, processing one movie at a time with a full DOM tree."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.dom import minidom

FILMS_BASE_URL = "http://films.example"
URL_PATTERNS = {
    "budgets": r"http://ledger\.example/budgets/(.*)",
    "search": r"http://films\.example/find\?q=(.*)&s=tt",
    "detail": r"http://films\.example/title/([^/]+)/(?:\?.*)?",
    "reviews": r"http://films\.example/title/([^/]+)/reviews",
}


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.document = minidom.Document()
        self.stack = [self.document.createElement("page")]

    def handle_starttag(self, tag, attrs):
        for tag_to_close in {
            "td": ("td", "th"),
            "th": ("td", "th"),
            "tr": ("td", "th", "tr"),
        }.get(tag, ()):
            open_tags = [
                element.tagName
                for element in self.stack
                if element.tagName in ("table", tag_to_close)
            ]
            if open_tags[-1:] == [tag_to_close]:
                self.handle_endtag(tag_to_close)
        element = self.stack[-1].appendChild(self.document.createElement(tag))
        for name, value in reversed(attrs):
            element.setAttribute(name, value or "")
        if tag not in ("br", "hr", "img", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.stack) if element.tagName == tag
        ]
        if depths:
            del self.stack[depths[-1] :]

    def handle_data(self, data):
        self.stack[-1].appendChild(self.document.createTextNode(data))

    def handle_comment(self, data):
        self.stack[-1].appendChild(self.document.createComment(data))


def parse_html(html: str | None) -> minidom.Element:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.stack[0].normalize()
    return builder.stack[0]


def walk(node) -> Iterator:
    yield node
    for child in node.childNodes:
        yield from walk(child)


def text(node) -> str:
    return "".join(
        descendant.data
        for descendant in walk(node)
        if isinstance(descendant, minidom.Text)
    )


def integer(value: str, bits: int) -> int | None:
    is_integer = re.fullmatch(r"[+-]?[0-9]+", value.strip())
    return (
        int(value)
        if is_integer and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        else None
    )


def parse_decimal(value: str) -> float | None:
    return (
        float(value) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value.strip()) else None
    )


def parse_first_search_result(html: str | None) -> dict:
    cells = [
        td
        for td in parse_html(html).getElementsByTagName("td")
        if "result_text" in td.getAttribute("class").split()
    ]
    links = cells[0].getElementsByTagName("a") if cells else []
    href = (
        links[0].getAttribute("href")
        if links and links[0].hasAttribute("href")
        else None
    )
    segments = (href or "").split("/")
    return {"href": href, "title_id": segments[2] if len(segments) > 2 else None}


def parse_movie_details(html: str | None) -> dict:
    page = parse_html(html)

    def get_span_texts(attribute: str, value: str) -> list[str]:
        return [
            text(span)
            for span in page.getElementsByTagName("span")
            if span.getAttribute(attribute) == value
        ]

    return {
        "title": [*map(text, page.getElementsByTagName("title")), ""][0][:-7],
        "genres": get_span_texts("itemprop", "genre"),
        "score": parse_decimal([*get_span_texts("itemprop", "ratingValue"), ""][0])
        or 0.0,
        "year": integer([*get_span_texts("id", "titleYear"), ""][0][1:-1], 32) or 0,
        "director": [*get_span_texts("itemprop", "director"), ""][0].strip(),
        "actors": [
            name.strip().replace(",", "")
            for name in get_span_texts("itemprop", "actors")
        ],
    }


def reviews(html: str | None) -> list[dict]:
    page, parsed_reviews = parse_html(html), []
    nodes = list(walk(page))
    for heading, rating_node in zip(nodes, nodes[3:]):
        if heading.nodeName != "h2" or not isinstance(rating_node, minidom.Element):
            continue
        score = parse_decimal(rating_node.getAttribute("alt").partition("/")[0])
        body = getattr(heading.parentNode.nextSibling, "nextSibling", None)
        if score is not None and isinstance(body, minidom.Element):
            parsed_reviews.append(
                {"title": text(heading), "score": score, "content": text(body)}
            )
    return parsed_reviews


class ReferenceCrawl:
    def __init__(self, fetches: list[dict]):
        unique_fetches = {fetch["fetch_id"]: fetch for fetch in fetches}.values()
        self.fetches = sorted(
            unique_fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )
        self.current = {
            fetch["url"]: fetch["html"]
            for fetch in self.fetches
            if fetch["status"] == 200
        }

    def pages(self, page_type: str) -> Iterator[tuple[str, str, str | None]]:
        """Yield (URL, name or title ID, HTML) for the latest successful fetch of each page of the given type."""
        for url, html in self.current.items():
            if match := re.fullmatch(URL_PATTERNS[page_type], url, re.DOTALL):
                yield url, match[1], html

    def listed(self) -> Iterator[dict]:
        for url, _, html in sorted(self.pages("budgets")):
            cells = [text(cell) for cell in parse_html(html).getElementsByTagName("td")]
            for position in range(len(cells) // 6):
                _, _, name, budget, _, gross = cells[6 * position : 6 * position + 6]
                budget, gross = (
                    integer(re.sub("[$,]", "", amount), 64)
                    for amount in (budget, gross)
                )
                yield {
                    "list_url": url,
                    "list_pos": position,
                    "name": name.strip(),
                    "budget": budget,
                    "gross": gross,
                }

    def route(self, name: str) -> tuple[str | None, list[str]]:
        """Resolve a movie name to its title ID and the required URLs discovered so far."""
        search_url = f"{FILMS_BASE_URL}/find?q={name}&s=tt"
        hit = parse_first_search_result(self.current.get(search_url))
        if hit["title_id"] is None:
            return None, [search_url]
        return hit["title_id"], [
            search_url,
            FILMS_BASE_URL + hit["href"],
            f"{FILMS_BASE_URL}/title/{hit['title_id']}/reviews",
        ]

    def outcome(self, name: str) -> str:
        title_id, urls = self.route(name)
        for page_type, url in zip(("search", "detail", "reviews"), urls):
            if url not in self.current or not re.fullmatch(
                URL_PATTERNS[page_type], url, re.DOTALL
            ):
                return f"no_{page_type}_page"
        return "no_hit" if title_id is None else "matched"

    def movie_fields(self, name: str) -> dict:
        if self.outcome(name) != "matched":
            return dict.fromkeys([*parse_movie_details(None), "reviews"])
        _, (_, detail_url, reviews_url) = self.route(name)
        return {
            **parse_movie_details(self.current[detail_url]),
            "reviews": reviews(self.current[reviews_url]),
        }
