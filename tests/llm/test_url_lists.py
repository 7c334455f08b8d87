import random
from collections import Counter

from pyspark.sql.functions import lit

from reelmood.llm.url_lists import ACTIONS, apply_url_rules
from tests.llm.support import collect_multiset, table, with_conflicting_columns
from tests.support.tables import at

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "rule string, action string, listed_at timestamp, expires_at timestamp"


def test_matches_point_in_time_reference(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    # Ordered from most to least specific.
    rules = ["w.a.test/x", "w.a.test", "a.test/x/1", "a.test"]
    rules_by_url = {"w.a.test/x/1": rules, "a.test/xy": ["a.test"], "wa.test/": []}
    entries = [
        (
            rng.choice(rules),
            rng.choice(ACTIONS),
            at(hour),
            at(hour + rng.choice([0, 2, 999])),
        )
        for hour in rng.choices(range(5, 60), k=70)
    ]
    captures = [
        (page_id, f"http://{rng.choice(list(rules_by_url))}", at(rng.randrange(70)))
        for page_id in range(600)
    ]

    def evaluate_rules(url: str, fetched_at) -> tuple:
        for rule in rules_by_url[url.removeprefix("http://")]:
            rule_entries = (entry[1:] for entry in entries if entry[0] == rule)
            history = [
                (listed_at, -ACTIONS.index(action), expires_at, action)
                for action, listed_at, expires_at in rule_entries
                if listed_at <= fetched_at
            ]
            if history and max(history)[2] > fetched_at and max(history)[3] != "remove":
                return max(history)[3] == "block", rule
        return False, None

    result = apply_url_rules(
        table(spark, CAPTURES_SCHEMA, captures), table(spark, ENTRIES_SCHEMA, entries)
    )
    expected = Counter(
        (page_id, *evaluate_rules(url, fetched_at))
        for page_id, url, fetched_at in captures
    )
    assert collect_multiset(result.select("page_id", "blocked", "rule")) == expected


def test_edge_case_urls_timestamps_and_rows(spark):
    entries = [
        ("*.Bad.test", "block"),
        ("https://ok.test/ads/", "block"),
        ("0.0.1", "block"),
        ("[::1]", "block"),
    ]
    entries += [("late.test", "block", at(9)), ("brief.test", "block", None, at(9))]
    entries += [(None, "block"), ("ok.test", None), ("", "block")]
    cases = [
        ("HTTPS://user:pw@WWW.bad.test.:8080/?q=1", at(1), True),
        ("http://bad.test@ok.test/?u=http://bad.test", at(1), False),
        ("http://ok.test/x/.././/%41ds/" + "y/" * 50_000, at(1), True),
        ("http://ok.test/adsense%", at(1), False),
        ("http://10.0.0.1/", at(1), False),
        ("http://[::1]:80/", at(1), True),
        ("late.test", at(1), False),
        ("late.test", None, True),
        ("late.test", None, True),
        ("brief.test", None, False),
        ("", at(1), False),
        (None, None, False),
    ]
    captures = table(
        spark,
        CAPTURES_SCHEMA,
        [(None, url, fetched_at) for url, fetched_at, _ in cases],
    )
    captures = with_conflicting_columns(captures).withColumn("rule", lit(1))
    result = apply_url_rules(
        captures, with_conflicting_columns(table(spark, ENTRIES_SCHEMA, entries * 2))
    )
    assert result.columns == [*captures.columns, "blocked", "listed_at"]
    expected = Counter((url, blocked, "verdict") for url, _, blocked in cases)
    assert collect_multiset(result.select("url", "blocked", "verdict")) == expected


def test_empty_tables(spark):
    captures = table(spark, CAPTURES_SCHEMA, [(1, "a.test", at(0))])
    entries = table(spark, ENTRIES_SCHEMA, [("a.test", "block")])
    assert not apply_url_rules(captures, entries.limit(0)).first().blocked
    assert apply_url_rules(captures.limit(0), entries.drop("expires_at")).isEmpty()
