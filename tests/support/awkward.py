"""A small edge-case dataset. All names, texts, pages and malformed messages are synthetic."""

import json
import random

from tests.support.tables import at, messages, make_model_record, movie

PEOPLE = [
    "",
    "Ann",
    "ann",
    " Ann",
    "Bob",
    "Cy",
    "Dee",
    "Éa",
    "～",
    "😀",
    "a:b",
    'Q "R"',
    *"HIJKLMN",
]
GENRES = ["Drama", " Drama", "drama", "Crime", "Comédie", ""]
POSITIVE_WORDS = ["great", "GREAT!", "superb", "ΟΔΟΣ", "fine_line", "10/10"]
NEGATIVE_WORDS = ["dull", "Dull,", "awful", "İstanbul", "café", "½²"]
NEUTRAL_WORDS = [
    "the",
    "a",
    "film",
    "cast",
    "plot",
    "<br />",
    "it's",
    "𝐀",
    "𝐀𝐁",
    "映画",
    "\n",
    "😀",
]
FILMS_BASE_URL = "http://films.example"

_random = random.Random(5)


def _random_review_text(sentiment: int) -> str:
    words = _random.choices(
        (NEGATIVE_WORDS, POSITIVE_WORDS)[sentiment], k=_random.randint(0, 3)
    )
    words += _random.choices(
        NEUTRAL_WORDS + NEGATIVE_WORDS + POSITIVE_WORDS, k=_random.randint(0, 4)
    )
    return " ".join(words)


def _random_movie() -> dict:
    sentiments = _random.choices([0, 1], k=_random.choice([0, 1, 2, 3, 3, 5, 7]))
    return movie(
        sentiments,
        [_random_review_text(sentiment) for sentiment in sentiments],
        budget=_random.choice([0, 3, 100, 7000, 2**63 - 1]),
        gross=_random.choice([0, -5, 100, 950, 31337, 2**63 - 1]),
        title=_random.choice(
            ["", "Alpha", "alpha", 'Two\nlines "quoted" \\ ', "Gamma"]
        ),
        genres=_random.choices(GENRES, k=_random.randint(0, 3)),
        score=_random.choice([0.0, 6.7, 9.4, 7.9, 5.0, 0.1 + 0.2]),
        year=_random.choice([0, -4, 9, 999, *range(1990, 2002)]),
        director=_random.choice([None, "Dee", "Dee", "Dee", *PEOPLE]),
        actors=_random.choices(PEOPLE, k=_random.randint(0, 4)),
    )


def _drop_sentiments(classified_movie: dict) -> dict:
    return {
        **classified_movie,
        "reviews": [
            _drop_field(review, "sentiment") for review in classified_movie["reviews"]
        ],
    }


def _drop_field(record: dict, name: str) -> dict:
    return {key: value for key, value in record.items() if key != name}


def _make_message_log(payloads: list) -> list[dict]:
    """Build messages with out-of-order, often tied timestamps, followed by retries of the first ten."""
    log = [
        {**message, "sent_at": at(_random.choice([0, 0.5, 23.9, 24, 48, 50, 300]))}
        for message in messages(*payloads)
    ]
    return log + [
        {**message, "message_id": 1000 + message["message_id"]} for message in log[:10]
    ]


REVIEW = movie()["reviews"][0]
EDGE_CASE_DOCUMENTS = [
    {},
    {"budget": 1, "gross": 2},
    _drop_field(movie(), "director"),
    _drop_field(movie(year="x"), "title"),
    movie(sentimentScore=99, extra={"deep": [1.0, None]}, score=8),
    movie(director=5),
    movie(title=None),
    movie(title=7),
    movie(budget=1.0),
    movie(budget="1"),
    movie(gross=2**63),
    movie(year=2**31),
    movie(score="7.5"),
    movie(score=True),
    movie(genres="Drama"),
    movie(genres=["Drama", None]),
    movie(actors=[1]),
    movie(reviews={}),
    movie(reviews=[None]),
    movie(reviews=["fine", _drop_field(REVIEW, "content")]),
    movie(reviews=[{**REVIEW, "score": None}]),
    *(
        movie(reviews=[{**REVIEW, "sentiment": invalid_value}])
        for invalid_value in (2, -1, 1.0, "1", True, None)
    ),
    {**_drop_field(movie(), "year"), "Year": 1994},
    7,
    9.0,
    True,
    [movie()],
]
INVALID_JSON_VALUES = [
    None,
    "",
    " ",
    '{"budget":',
    "nope",
    json.dumps(movie()) * 2,
    json.dumps(movie()) + "]",
    "1,2",
]
EDGE_CASE_MESSAGES = [
    *EDGE_CASE_DOCUMENTS,
    *INVALID_JSON_VALUES,
    "null",
    '"text"',
    "[]",
    f" \t{json.dumps(movie())} ",
]
INVALID_SNAPSHOTS = [
    *INVALID_JSON_VALUES,
    "{}",
    "[1]",
    "3",
    *({"a": 1, "b": invalid_value} for invalid_value in (1.0, "1", None, True, 2**31)),
]
SNAPSHOT_KEYS = [
    "1994",
    "01994",
    " 1994\xa0",
    "+7",
    "-3",
    "2001",
    "19.5",
    "",
    "x",
    "99999999999",
    "١٩",
]


def _random_snapshot() -> dict:
    return {
        key: _random.randint(4, 6)
        for key in _random.sample(SNAPSHOT_KEYS, _random.randint(1, 8))
    }


def _render_budget_cells(
    name: str, budget: str = "$1,000", gross: str = "$2,500"
) -> str:
    return f"<td>1</td><td>date</td><TD>{name}</TD><td>{budget}</td><td>$1</td><td>{gross}</td>"


def _render_search_result(href: str) -> str:
    return f'<td class="result_text_icon"><a href="/x/y/">no</a></td><td class="top\tresult_text"><b><a href="{href}">'


def _render_review(title: str, rating: str, body: str) -> str:
    return f'<div>\n<h2>{title}</h2>\n<img alt="{rating}"><br>\n</div>\n{body}\n'


DETAIL_PAGE = """<title>Alpha &amp; 😀 (1994) - Reel</title><title>Second</title>
<script>"<span itemprop='director'>script</span>"</script><!-- <span itemprop="genre">comment</span> -->
<meta itemprop="ratingValue"><div itemprop="genre">no span</div>
<span id="titleYear">(<a>1994</a>)</span><SPAN itemprop="ratingValue">\n8.5&nbsp;</SPAN>
<span itemprop="ratingValue">1</span><span itemprop="genre"> Drama</span><span itemprop="genre"></span>
<span itemprop="director">&nbsp;<a><span itemprop="name">Dee</span></a> </span>
<span itemprop="actors"> <span itemprop="name">Ann, Jr.</span> , </span><span itemprop="actors">,</span>"""
REVIEWS_PAGE = "".join(
    [
        _render_review(
            "Loved it", "9/10", "<p> A <b>great</b><br>film &lt;3<!-- hidden --></p>"
        ),
        _render_review("Half", " 7.5 /5/x", "<p>dull, dull</p>"),
        _render_review("No slash", "3", "<p></p>"),
        _render_review("Avatar", "avatar", "<p>dropped</p>"),
        _render_review("Exponent", "1e1/10", "<p>dropped</p>"),
        _render_review("", "9/10", "<p>dropped: the third node is the line break</p>"),
        _render_review(
            "<i>Nested</i>", "9/10", "<p>dropped: the third node is white space</p>"
        ),
        _render_review("Comment as body", "9/10", "<!-- gone -->"),
        '<div><h2><i>Tight</i></h2><img alt="4/10"/></div><!-- counts --><section>superb</section>',
        '<section><div><h2>Last child</h2> <img alt="5/10"></div> </section><p>no sibling</p>',
        '<h2>No parent</h2> <img alt="5/10"> <p>dropped</p>',
    ]
)
LISTED_TITLES = [
    "Alpha",
    " Alpha&nbsp;",
    "<b>R&amp;B + 100% #1</b>&amp;s=tt",
    "",
    "Never searched",
    "Failed search",
]
LISTED_TITLES += [
    "No link",
    "Short link",
    "Help link",
    "Other help link",
    "Trivia link",
]
LISTED_TITLES += ["No reviews", "Empty pages", "Twin", "Alpha"]
PAGES = [
    (
        "http://ledger.example/budgets/2",
        1,
        200,
        "<tr>"
        + "".join(map(_render_budget_cells, LISTED_TITLES))
        + "<td>footer</td>" * 5,
    ),
    ("http://ledger.example/budgets/2", 0, 200, _render_budget_cells("Outdated")),
    ("http://ledger.example/budgets/2", 30, 500, _render_budget_cells("Error page")),
    (
        "http://ledger.example/budgets/10",
        1,
        200,
        _render_budget_cells("Alpha", "n/a", "")
        + _render_budget_cells("Twin", " $-1,2 ", "9" * 19),
    ),
    ("http://ledger.example/budgets/", 1, 200, None),
    ("http://ledger.example/budgets", 1, 200, _render_budget_cells("Not a list")),
    (
        f"{FILMS_BASE_URL}/find?q=Alpha&s=tt",
        1,
        200,
        _render_search_result("/title/old/"),
    ),
    (
        f"{FILMS_BASE_URL}/find?q=Alpha&s=tt",
        1,
        200,
        _render_search_result("/title/a1/?r=1&amp;x=/2"),
    ),
    (
        f"{FILMS_BASE_URL}/find?q=R&B + 100% #1&s=tt&s=tt",
        1,
        200,
        _render_search_result("/title/a1/"),
    ),
    (f"{FILMS_BASE_URL}/find?q=Twin&s=tt", 1, 200, _render_search_result("/title/a1/")),
    (f"{FILMS_BASE_URL}/find?q=&s=tt", 1, 200, None),
    (f"{FILMS_BASE_URL}/find?q=Failed search&s=tt", 1, 404, "gone"),
    (f"{FILMS_BASE_URL}/find?q=Failed search&s=tt", 2, None, None),
    (
        f"{FILMS_BASE_URL}/find?q=No link&s=tt",
        1,
        200,
        '<td class="result_text"><a>x</a></td>' + _render_search_result("/title/a1/"),
    ),
    (f"{FILMS_BASE_URL}/find?q=Short link&s=tt", 1, 200, _render_search_result("#")),
    (
        f"{FILMS_BASE_URL}/find?q=Help link&s=tt",
        1,
        200,
        _render_search_result("/help/"),
    ),
    (
        f"{FILMS_BASE_URL}/find?q=Other help link&s=tt",
        1,
        200,
        _render_search_result("/help/"),
    ),
    (
        f"{FILMS_BASE_URL}/find?q=Trivia link&s=tt",
        1,
        200,
        _render_search_result("/title/b2/trivia"),
    ),
    (
        f"{FILMS_BASE_URL}/find?q=No reviews&s=tt",
        1,
        200,
        _render_search_result("/title/b2/"),
    ),
    (
        f"{FILMS_BASE_URL}/find?q=Empty pages&s=tt",
        1,
        200,
        _render_search_result("/title/c3/"),
    ),
    (f"{FILMS_BASE_URL}/title/a1/?r=1&x=/2", 23.9, 200, DETAIL_PAGE),
    (f"{FILMS_BASE_URL}/title/a1/", 2, 200, "<title>Short</title>"),
    (f"{FILMS_BASE_URL}/title/a1/", 24, 200, DETAIL_PAGE.replace("1994", "2001")),
    (f"{FILMS_BASE_URL}/title/a1/reviews", 1, 200, REVIEWS_PAGE),
    (f"{FILMS_BASE_URL}/title/a1/reviews\n", 1, 200, REVIEWS_PAGE),
    (
        f"{FILMS_BASE_URL}/title/b2/",
        1,
        200,
        '<span id="titleYear">(TV)</span><span itemprop="ratingValue">8,5</span>',
    ),
    (f"{FILMS_BASE_URL}/title/b2/trivia", 1, 200, DETAIL_PAGE),
    (f"{FILMS_BASE_URL}/title/b2/reviews", 1, 503, None),
    (f"{FILMS_BASE_URL}/title/c3/", 1, 200, None),
    (f"{FILMS_BASE_URL}/title/c3/reviews", 1, 200, ""),
    (f"{FILMS_BASE_URL}/title/d4/reviews", 1, 200, REVIEWS_PAGE),
    (f"{FILMS_BASE_URL}/title//", 1, 200, DETAIL_PAGE),
]
FETCHES = [
    {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": at(hours),
        "status": status,
        "html": html,
    }
    for fetch_id, (url, hours, status, html) in enumerate(PAGES)
]
CORPUS = {
    **{
        f"{split}/{label}/{i}.txt": _random_review_text(sentiment)
        for split, size in (("train", 30), ("test", 10))
        for sentiment, label in enumerate(("neg", "pos"))
        for i in range(size)
    },
    **dict.fromkeys(
        ["train/pos/_a.txt", "train/neg/same.txt", "test/neg/a b.txt"], "great film"
    ),
    **dict.fromkeys(["train/neg/empty.txt", "test/pos/empty.txt"], ""),
    **dict.fromkeys(
        ["train/pos/.a.txt", "train/pos/.txt", "train/pos/a.TXT", "train/pos/a.txt\n"],
        "skipped",
    ),
    **dict.fromkeys(
        [
            "train/pos/old/a.txt",
            "train/unsup/a.txt",
            "Train/pos/a.txt",
            "x/train/pos/a.txt",
        ],
        "skipped",
    ),
    "train/pos/long.txt": "plot " * 20_000 + "lastword",
}
ARCHIVE_FILES = [
    "save-1704153599999.txt/part-0",
    "save-1704153600000.txt/part-0",
    "save-7.txt/_x",
]
UNFINISHED_FILES = [
    "save-7.txt/_temporary/0/part-0",
    "save-.txt/part-0",
    f"save-{'1' * 15}.txt/part-0",
]
CATALOGS = [
    json.dumps(
        {f"entry {i}": _drop_sentiments(_random_movie()) for i in range(8)},
        indent=2,
        ensure_ascii=False,
    ),
    json.dumps(
        dict(enumerate([*EDGE_CASE_DOCUMENTS, None, "text"]))
        | {"": movie(), "😀": 1, "～": 2}
    ),
    *(text for text in INVALID_JSON_VALUES if text is not None),
    "{}",
    json.dumps([movie()]),
]

TABLES = {
    "movies": [
        {
            **_random_movie(),
            "movie_id": movie_id,
            "received_at": at(_random.choice([0, 24, 50])),
        }
        for movie_id in range(150)
    ],
    "review_labels": [
        {
            "label_id": label_id,
            "movie_id": _random.choice([-1, *range(20)]),
            "review_pos": _random.choice([-1, 0, 0, 1, 2, 500]),
            "label": _random.choice(
                ["pos", "pos", "neg", "neg", "NEG", "unsure", None]
            ),
            "labelled_at": at(_random.choice([0, 1])),
        }
        for label_id in range(150)
    ],
    "raw_messages": _make_message_log(
        [
            *(_drop_sentiments(_random_movie()) for _ in range(40)),
            *EDGE_CASE_MESSAGES,
            [_drop_sentiments(_random_movie()), None, "text", *EDGE_CASE_DOCUMENTS],
            json.dumps(
                [_drop_sentiments(_random_movie()), _drop_sentiments(_random_movie())],
                indent=1,
            ),
        ]
    ),
    "classified_messages": _make_message_log(
        [
            *(_random_movie() for _ in range(60)),
            *EDGE_CASE_MESSAGES,
            _drop_sentiments(movie()),
        ]
    ),
    "result_messages": [
        {**message, "topic": _random.choice(["genre", "years", "years", "score"])}
        for message in _make_message_log(
            [*(_random_snapshot() for _ in range(40)), *INVALID_SNAPSHOTS]
        )
    ],
    "archive_lines": [
        *(
            {
                "path": _random.choice(ARCHIVE_FILES),
                "line": f"(null,{json.dumps(_random_movie())})",
            }
            for _ in range(30)
        ),
        *(
            {"path": path, "line": f"(null, {json.dumps(movie())} )"}
            for path in 2 * ARCHIVE_FILES + UNFINISHED_FILES
        ),
        *(
            {"path": ARCHIVE_FILES[0], "line": f"(null,{json.dumps(document)})"}
            for document in EDGE_CASE_DOCUMENTS
        ),
        *(
            {"path": ARCHIVE_FILES[1], "line": line.replace("M", json.dumps(movie()))}
            for line in (
                "",
                "(null,)",
                "(null,null)",
                "(null,M",
                "(key,M)",
                "M",
                " (null,M)",
                "(null,M))",
            )
        ),
    ],
    "catalog_files": [
        {"path": f"dump-{i}.json", "content": text} for i, text in enumerate(CATALOGS)
    ],
    "crawl_pages": FETCHES + FETCHES[::2],
    "corpus_files": [{"path": path, "content": text} for path, text in CORPUS.items()],
    "sentiment_models": [
        make_model_record(
            7,
            48,
            0.05,
            great=1.1,
            superb=0.9,
            dull=-1.3,
            awful=-0.7,
            οδος=0.4,
            stanbul=-0.5,
            film=0.02,
            the=0.01,
        ),
        make_model_record(9, 24, 0.25),
        make_model_record(3, 48, -0.1, great=0.3, dull=0.6, cafe=-0.8, plot=0.35),
    ],
    "stop_words": [{"word": word} for word in ("the", "it", "a")],
}
