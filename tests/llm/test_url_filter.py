import re
from random import Random

import pytest

from foldcast.llm import queries
from foldcast.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade
from foldcast.llm.url_filter import classify_urls
from foldcast.operators.bounded import create_small_df
from tests.llm.support import preserves_conflicting_columns, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
    collect_sorted_rows,
)


def make_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id long, url string")


def rules(spark, rows):
    return create_small_df(spark, rows, "host string, path string, verdict string")


def test_multilevel_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr("string(id % 30000) AS key")
    members_df = spark.range(0, 40_000, 10).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(members_df, universe_df, first_error_rate=0.25)
    assert len(cascade.levels) >= 3
    assert universe_df.where(
        f"({cascade.contains('key')}) != endswith(key, '0')"
    ).isEmpty()
    assert (
        sum(len(level.words) for level in cascade.levels) * 64 < 20 * members_df.count()
    )
    assert BloomCascade.build(members_df, universe_df, max_bytes=100) is None


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0], ids=["cascade", "joined"])
def test_verdicts_match_brute_force_with_many_rules(spark, max_bytes):
    rng = Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/y"], k=rng.randrange(4)))

    rule_rows = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [random_host_and_path() for _ in range(2000)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rule_rows
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((host, path, rule, verdict))
    pages_df = make_pages_df(
        spark, [f"https://{host}{path}?q=/x" for host, path in url_parts]
    )
    classified_df = classify_urls(
        pages_df, rules(spark, rule_rows), default="block", max_cascade_bytes=max_bytes
    )
    assert [row[2:] for row in sorted(classified_df.collect())] == expected


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://É.Example.NET/en/#x": ("É.example.net", "/en/", "example.net/en/", "allow"),
        "http://example.net/EN/\n": ("example.net", "/EN/\n", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "a:///b://x.net/": ("", "/b://x.net/", None, "allow"),
        f"a://{'x.' * 99_999}org/fr/": (
            f"{'x.' * 99_999}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
    }
    incomplete_rules = [(None, "/", "block"), ("", None, "block"), ("a.net", "", None)]
    rule_rows = [*queries.URL_RULES * 2, *incomplete_rules]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*cases] * 2), "host", "path", "rule", "verdict"
    )
    classified_df = classify_urls(
        pages_df, with_conflicting_columns(rules(spark, rule_rows))
    )
    actual = (
        classified_df.orderBy("page_id")
        .select("host", "path", "rule", "verdict")
        .collect()
    )
    assert actual == [*cases.values()] * 2 and preserves_conflicting_columns(
        classified_df
    )


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    single_page_df = make_pages_df(spark, ["http://a.net/"])
    assert collect_sorted_rows(
        classify_urls(single_page_df, rules(spark, [])).select("rule", "verdict")
    ) == [(None, "allow")]
    assert classify_urls(
        single_page_df.limit(0), rules(spark, queries.URL_RULES)
    ).isEmpty()
    with pytest.raises(Exception, match="not a rule: deny net /"):
        classify_urls(single_page_df, rules(spark, [("net", "/", "deny")]))


def test_url_verdicts_match_reference_sql_without_join(spark):
    data_dir = get_data_dir("sf0.01")
    classified_df = queries.url_verdicts(spark, data_dir)
    plan = get_physical_plan(classified_df)
    assert not re.search("Join|Exchange|Python|Pandas|Arrow|html", plan)
    assert_matches_sql(classified_df, queries.URL_VERDICTS_SQL, data_dir)
