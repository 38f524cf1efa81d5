"""URL filter tests. All URLs and labels are synthetic."""

from __future__ import annotations

import duckdb
import pytest

from curbtime.llm import jobs
from curbtime.llm.url_filter import filter_urls
from curbtime.session import create_local_df
from tests.comparison import assert_same_table
from tests.llm.corpus import row_counts


def make_pages_df(spark, rows):
    page_rows = [
        (page_id, url, is_bad, "extra", "extra")
        for page_id, (url, is_bad) in enumerate(rows)
    ]
    return create_local_df(
        spark,
        page_rows,
        "page_id bigint, url string, bad boolean, host string, path string",
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://WWW.Example.com/en/1?q=/x": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/\n1": ("net", "/es/\n1", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = filter_urls(
        make_pages_df(spark, [(url, None) for url in cases]), jobs.URL_RULES
    )
    assert [tuple(row)[1:5] for row in result_df.orderBy("page_id").collect()] == list(
        cases.values()
    )


def test_merges_similar_paths_and_blocks_bad_templates_including_unlabelled_pages(
    spark, rng
):
    users = ["".join(rng.choices("ghijklmnop", k=8)) for _ in range(40)]
    rows = [
        (f"http://a.org/users/{user}/offers", n % 2 == 0 or None)
        for n, user in enumerate(users)
    ]
    rows += [(f"http://a.org/users/{user}/posts", False) for user in users]
    rows += [
        (f"http://b.org/{section}/{n}.html", n < 2)
        for section in ("news", "sport")
        for n in range(30)
    ]
    rows += [("http://c.org/only", True), ("http://d.org" + "/deep" * 50_000, None)]
    result_df = filter_urls(make_pages_df(spark, rows)).cache()
    assert row_counts(result_df, "host", "template", "verdict") == {
        ("a.org", "/users/*/offers", "block"): 40,
        ("a.org", "/users/*/posts", "allow"): 40,
        ("b.org", "/*/{n}.html", "allow"): 60,
        ("c.org", "/*", "allow"): 1,
        ("d.org", "/*" * 7, "allow"): 1,
    }
    host_purity = (1 + 10 * 25 / 121) / 11
    assert result_df.filter("host = 'c.org'").first().purity == pytest.approx(
        (1 + 10 * host_purity) / 11
    )


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(1, "http://a.org/x", True)] * 2 + [(None, "http://a.org/x", None)]
    result_df = filter_urls(
        create_local_df(spark, rows, "page_id bigint, url string, bad boolean")
    )
    assert row_counts(result_df, "page_id") == {(1,): 2, (None,): 1}


def test_url_job_rule_matching_agrees_with_reference_sql(spark, small_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_tables}/pages.parquet").create_view("pages")
        expected = conn.sql(jobs.URL_RULE_FITS_SQL).to_arrow_table()
    result_df = jobs.url_verdicts(spark, small_tables)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
