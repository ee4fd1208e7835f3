"""Tests for URL filtering against SQL and brute-force reference implementations."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import duckdb

from parcelflow.llm.queries import URL_VERDICTS_SQL, url_verdicts
from parcelflow.llm.url_filter import find_candidate_rules, filter_urls
from tests.llm.support import assert_native_plan, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows

RULES_SCHEMA = "verdict string, host string, path string"
CASES = {
    "https://EXAMPLE.com/en/A?x=/de/#f": (
        "example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://x.org/a.net/es/": ("x.org", "/a.net/es/", None, "allow"),
    "a/b?c://É\n.NET/fr/\n://com/": ("É\n.net", "/fr/\n://com/", "net/fr/", "block"),
    "://net/es/": ("net", "/es/", "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://"
    + "a." * 50_000
    + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
}


def run_reference_sql(data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        cursor = conn.execute(URL_VERDICTS_SQL)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def test_known_urls_have_expected_verdicts(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, pages=list(enumerate(CASES)))
    result = url_verdicts(spark, data_dir)
    assert collect_by_key(result, "page_id", "host", "path", "rule", "verdict") == dict(
        enumerate(CASES.values())
    )
    assert_same_rows(result, run_reference_sql(data_dir))


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_data):
    result = url_verdicts(spark, str(sample_data / "sf0.01"))
    assert_native_plan(result)
    assert_same_rows(result, run_reference_sql(str(sample_data / "sf0.01")))


def test_random_wildcard_rules_match_brute_force(spark):
    rng = random.Random(1)

    def join_random_parts(parts: list[str], separator: str, min_parts: int) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(min_parts, 3)))

    literals = ["a", "b", "ab", "a-b", "a+b"]
    wildcards = ["*", "a*", "*b"]
    locations = [
        (join_random_parts(literals, ".", 1), "/" + join_random_parts(literals, "/", 0))
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(literals + wildcards, ".", 0),
            "/" + join_random_parts(literals + wildcards, "/", 1),
        )
        for _ in range(80)
    ]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if fnmatchcase("." + host, "*." + (rule_host or "*"))
            and fnmatchcase(path, rule_path + "*")
        ]
        return max(matching_rules, default=(0, "review", None))[1:]

    pages = create_df(
        spark,
        "id long, url string",
        enumerate(f"http://{host}{path}" for host, path in locations),
    )
    result = filter_urls(pages, create_df(spark, RULES_SCHEMA, rules), default="review")
    assert collect_by_key(result, "id", "verdict", "rule") == {
        page_id: get_expected_verdict(*location)
        for page_id, location in enumerate(locations)
    }


def test_candidate_rules_are_joined_on_rarest_token_only(spark):
    locations = create_df(
        spark,
        "host string, path string",
        [(f"site{i}.com", "/news/1") for i in range(200)],
    )
    rules = create_df(
        spark,
        RULES_SCHEMA,
        [("block", f"site{i}.com", "/news/") for i in range(100, 300)],
    )
    assert find_candidate_rules(locations, rules).count() == 100


def test_handles_ties_null_rule_fields_duplicates_and_conflicting_columns(spark):
    rules = [
        ("allow", "a.com", None),
        ("block", "A.com", ""),
        ("block", "a.com", None),
        (None, "x.a.com", "/"),
    ]
    rules = create_df(spark, RULES_SCHEMA, [*rules, ("block", None, "ads/")])
    pages = create_df(
        spark,
        "id long, url string",
        [(None, "h://x.a.com/"), (None, "h://x.a.com/"), (1, "h://b/ads/1")],
    )
    pages = with_conflicting_columns(
        pages, "host", "rule", "verdict", "token", "pattern", "page", "count"
    )
    rows = collect_rows(
        filter_urls(
            pages, with_conflicting_columns(rules, "rule", "token", "count")
        ).orderBy("id")
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == [
        ("a.com", "block")
    ] * 2 + [("/ads/", "block")]
    assert {row[name] for row in rows for name in ("token", "page", "odd.name")} == {
        "extra"
    }


def test_empty_tables(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(spark, tmp_path)).isEmpty()
    result_without_rules = filter_urls(
        create_df(spark, "url string", [("h://a/",)]),
        create_df(spark, RULES_SCHEMA, []),
    )
    assert collect_by_key(result_without_rules, "host", "rule", "verdict") == {
        "a": (None, "allow")
    }
