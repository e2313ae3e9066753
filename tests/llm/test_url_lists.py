import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stallbook.llm.url_lists import ACTIONS, with_list_verdicts
from tests.llm.texts import CLASHING_COLUMNS, assert_extra_columns_preserved

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(1969, 12, 28) + timedelta(hours=hour)


def collect_verdicts(spark, captures: list[tuple], entries: list[tuple]) -> list:
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    captures_df = (
        spark.createDataFrame(captures, CAPTURES_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )
    return with_list_verdicts(
        captures_df, spark.createDataFrame(entries, ENTRIES_SCHEMA).coalesce(2)
    ).collect()


def replay_list_entries(entries: list[tuple], url: str, as_of: datetime) -> tuple:
    latest_actions = {}
    for name, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]))
    ):
        if effective_at <= as_of:
            latest_actions[name, pattern] = action
    host, *path = url.removeprefix("https://").split("/")
    matching_rules = []
    for (name, pattern), action in latest_actions.items():
        domain, *prefix = pattern.split("/")
        is_match = f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
        if is_match and action != "remove":
            matching_rules.append(
                (-len(domain), -len(pattern), action == "allow", name, pattern)
            )
    *_, is_allowed, name, pattern = min(matching_rules, default=(True, None, None))
    return not is_allowed, name, pattern


def test_verdicts_match_replay_of_list_entries(spark, either_plan):
    rng = random.Random(5)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "c.test"]
    paths = ["", "/p", "/pq", "/p/q", "/p/q/r"]

    def generate_url(num_excluded: int = 0) -> str:
        return rng.choice(hosts[: 5 - num_excluded]) + rng.choice(
            paths[: 5 - num_excluded]
        )

    entries = [
        (
            rng.choice("lm"),
            generate_url(1),
            rng.choice(ACTIONS),
            timestamp_at_hour(rng.randrange(200)),
        )
        for _ in range(60)
    ]
    entries += [
        ("l", "a.test", rng.choice(ACTIONS), timestamp_at_hour(n // 2 * 3))
        for n in range(120)
    ]
    captures = [
        (f"https://{generate_url()}", timestamp_at_hour(rng.randrange(-20, 260)))
        for _ in range(500)
    ]

    actual = collect_verdicts(spark, captures, entries)
    assert Counter(
        (r.url, r.fetched_at, r.blocked, r.list_name, r.pattern) for r in actual
    ) == (
        Counter(
            (*capture, *replay_list_entries(entries, *capture)) for capture in captures
        )
    )
    assert_extra_columns_preserved(actual)


def test_edge_case_urls_entries_and_timestamps(spark):
    # The username and password below are dummy values.
    entries = [
        (None, "*.Bad.test.", "block", None),
        ("l", "https://ok.test/ads/", "block", timestamp_at_hour(5)),
        ("l", "ok.test/ads", "remove", timestamp_at_hour(9)),
        ("l", "[::1]", "block", timestamp_at_hour(0)),
        ("l", None, "block", timestamp_at_hour(0)),
        ("l", "ok.test", None, timestamp_at_hour(0)),
        ("l", "ok.test", "ban", timestamp_at_hour(0)),
    ]
    expected = {
        (" HTTPS://user:pw@WWW.BAD.test.:8080/x?y#z ", timestamp_at_hour(0)): (
            "www.bad.test",
            True,
        ),
        ("http://bad.test@ok.test/", timestamp_at_hour(6)): ("ok.test", False),
        ("http://bad.test\\@ok.test/", timestamp_at_hour(6)): ("bad.test", True),
        ("http://ok.test/?next=bad.test", timestamp_at_hour(6)): ("ok.test", False),
        ("http://notbad.test", timestamp_at_hour(6)): ("notbad.test", False),
        ("http://[::1]:80/", timestamp_at_hour(6)): ("[::1]", True),
        ("bad.test:8080", None): ("bad.test", True),
        ("http://ok.test/ads" + "/deep" * 20_000, timestamp_at_hour(5)): (
            "ok.test",
            True,
        ),
        ("http://ok.test/ads?x", timestamp_at_hour(9)): ("ok.test", False),
        ("http://ok.test/ads", None): ("ok.test", False),
        ("http://ok.test/ADS", timestamp_at_hour(6)): ("ok.test", False),
        ("not an address", timestamp_at_hour(6)): (None, False),
        ("http://", timestamp_at_hour(6)): (None, False),
        ("", timestamp_at_hour(6)): (None, False),
        (None, None): (None, False),
    }
    actual = collect_verdicts(spark, list(expected), entries)
    assert {
        (row.url, row.fetched_at): (row.host, row.blocked) for row in actual
    } == expected


def test_empty_tables(spark):
    assert [
        row.blocked
        for row in collect_verdicts(
            spark, [("http://a.test", timestamp_at_hour(0))], []
        )
    ] == [False]
    assert collect_verdicts(spark, [], [("l", "a.test", "block", None)]) == []
