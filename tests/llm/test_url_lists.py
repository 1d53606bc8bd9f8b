"""Tests for the point-in-time URL filter against a per-capture replay of the list history."""

import re
from datetime import datetime, timedelta
from random import Random

from playmart.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals
from playmart.operators.groups import SMALL_GROUP_ROWS
from tests.support.compare import to_multiset, get_physical_plan, to_tuples
from tests.support.rows import table

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(offset)


def test_validity_intervals_skip_redundant_and_invalid_entries(spark):
    history = ["remove", "block", "BLOCK", "allow", "remove", "remove", "block"]
    entries = [("spam", "A.test", action, day(n)) for n, action in enumerate(history)]
    entries += [
        ("spam", "http://a.test./", "allow", day(6)),
        ("spam", "a.test", "wait", day(7)),
    ]
    entries += [(None, "b.test", "block", day(0)), ("spam", "b.test", "block", None)]
    entries += [("spam", pattern, "block", day(0)) for pattern in (None, "", "/path")]
    assert sorted(
        to_tuples(build_validity_intervals(table(spark, ENTRIES_SCHEMA, entries * 2)))
    ) == [
        ("spam", "a.test", "allow", day(3), day(4)),
        ("spam", "a.test", "block", day(1), day(3)),
        ("spam", "a.test", "block", day(6), None),
    ]


def test_skewed_pattern_history_is_split_across_tasks(spark):
    count = SMALL_GROUP_ROWS + 2000
    entries = [
        ("spam", "a.test", ["block", "remove"][n % 2], day(n)) for n in range(count)
    ]
    intervals_df = build_validity_intervals(
        table(spark, ENTRIES_SCHEMA, entries)
    ).select("valid_from", "valid_to")
    assert sorted(to_tuples(intervals_df)) == [
        (day(n), day(n + 1)) for n in range(0, count, 2)
    ]


def test_patterns_match_whole_domain_labels_and_path_segments(spark):
    entries = [
        ("spam", pattern, "block", day(0))
        for pattern in ("bad.test", "ok.test/ads", "[::1]")
    ]
    cases = {
        "https://bad.test": True,
        " HTTP://kim:x@WWW.Bad.Test.:8080/a?b#c": True,
        "bad.test/page": True,
        "http://[::1]:80/": True,
        "http://ok.test//ads/1.png": True,
        "http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000: True,
        "http://notbad.test/": False,
        "http://bad.test.ok.test/": False,
        "http://bad.test@ok.test/bad.test?u=http://bad.test": False,
        "http://ok.test/adsl": False,
        "http://ok.test/ADS": False,
        "": False,
        None: False,
    }
    captures_df = table(spark, CAPTURES_SCHEMA, [(url, day(1)) for url in cases])
    result_df = filter_captures(captures_df, table(spark, ENTRIES_SCHEMA, entries))
    assert dict(to_tuples(result_df.select("url", "blocked"))) == cases
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_captures_use_list_state_as_of_fetch_time(spark):
    rng = Random(1)
    hosts = ["a.test", "x.a.test", "b.test"]
    paths = ["", "/p", "/p/q"]
    entries = [
        (
            *map(rng.choice, (["one", "two"], hosts, paths, ACTIONS)),
            rng.randrange(1, 30),
        )
        for _ in range(70)
    ]
    captures = [
        (host, path, n / 2) for host in hosts for path in paths for n in range(64)
    ] * 2

    def get_expected_row(host, path, fetch_day):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[4], ACTIONS.index(entry[3]))
        )
        state = {
            entry[:3]: entry[3] for entry in sorted_entries if entry[4] <= fetch_day
        }
        matching_rules = [
            (len(domain), len(path_prefix), action, name, domain + path_prefix)
            for (name, domain, path_prefix), action in state.items()
            if action != "remove"
            and host.endswith(domain)
            and path.startswith(path_prefix)
        ]
        action, name, pattern = max(matching_rules, default=(None,) * 5)[2:]
        return f"http://{host}{path}", day(fetch_day), action == "block", name, pattern

    result_df = filter_captures(
        table(
            spark,
            CAPTURES_SCHEMA,
            [(f"http://{h}{p}", day(offset)) for h, p, offset in captures],
        ),
        table(
            spark,
            ENTRIES_SCHEMA,
            [
                (name, h + p, action, day(offset))
                for name, h, p, action, offset in entries
            ],
        ),
    )
    actual_df = result_df.select("url", "fetched_at", "blocked", "list_name", "pattern")
    assert to_multiset(actual_df) == to_multiset(
        get_expected_row(*capture) for capture in captures
    )


def test_handles_null_timestamps_empty_tables_and_column_conflicts(spark):
    entries_df = table(spark, ENTRIES_SCHEMA, [("spam", "a.test", "block", day(0))])
    captures_df = table(spark, CAPTURES_SCHEMA, [("a.test", None), ("a.test", day(0))])
    conflicting_df = captures_df.selectExpr(
        "*", "1 AS capture", "2 AS entry", "3 AS pattern", "4 AS labels"
    )
    result_df = filter_captures(
        conflicting_df, entries_df.selectExpr("*", "5 AS next", "6 AS strength")
    )
    assert to_multiset(
        result_df.select("blocked", "capture", "entry", "pattern", "labels")
    ) == to_multiset([(False, 1, 2, None, 4), (True, 1, 2, "a.test", 4)])
    assert (
        to_tuples(filter_captures(captures_df, entries_df.limit(0)).select("blocked"))
        == [(False,)] * 2
    )
    assert filter_captures(captures_df.limit(0), entries_df).isEmpty()
