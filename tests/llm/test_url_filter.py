"""Tests for URL parsing, filter rules and path templates."""

import duckdb
from pyspark.sql import functions as F

from tests.llm.texts import prose, with_conflicting_columns
from tests.support import assert_rows, collect_rows, create_df, group_by_key
from uttermill.llm import queries
from uttermill.llm.page_labels import is_low_quality_page
from uttermill.llm.url_filter import TemplateSettings, filter_urls


def run_url_filter(spark, labelled_urls, **options):
    rows = [
        (page_id, *labelled_url) for page_id, labelled_url in enumerate(labelled_urls)
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, bad boolean", rows)
    )
    return filter_urls(pages_df, F.col("bad"), **options)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 5_000
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://M.Example.NET/en/1?x=/de/": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net?next=/": ("net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "://É.org/fr/a\nb#c": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "x://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://example.com/de/http://a.org/": (
            "example.com",
            "/de/http://a.org/",
            "example.com/de/",
            "block",
        ),
        f"x://deep{deep_path}": ("deep", deep_path, None, "allow"),
    }
    options = dict(rules=queries.URL_RULES, settings=TemplateSettings(max_depth=2))
    result_df = run_url_filter(spark, [(url, None) for url in expected], **options)
    expected_rows = [
        (page_id, *values) for page_id, values in enumerate(expected.values())
    ]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected_rows
    )


def test_templates_are_generalised_merged_and_rejected(spark):
    slugs = [prose(seed, 3).replace(" ", "-") for seed in range(30)]
    labelled_urls = [
        *((f"x://shop/tag/{slug}", n < 20 or None) for n, slug in enumerate(slugs)),
        *((f"x://shop/item/{n}.html", False) for n in range(30)),
        *((f"x://shop/help/{n}", None) for n in range(30)),
        *(
            (f"x://news/{lang}/{n}", n == 0)
            for lang in ("en", "de", "fr")
            for n in range(10)
        ),
        *[("x://other/tag/sale", False)] * 2,
        ("x://once/page", True),
    ]
    groups = group_by_key(
        collect_rows(run_url_filter(spark, labelled_urls)),
        "host",
        "template",
        "verdict",
    )
    assert {key: len(rows) for key, rows in groups.items()} == {
        ("shop", "/tag/*", "block"): 30,
        ("shop", "/item/{n}.html", "allow"): 30,
        ("shop", "/help/{n}", "allow"): 30,
        ("news", "/*/{n}", "allow"): 30,
        ("other", "/tag/sale", "allow"): 2,
        ("once", "/page", "allow"): 1,
    }
    assert groups["shop", "/tag/*", "block"][0].purity == (20 + 2 * (24 / 83)) / 22


def test_empty_table(spark):
    assert_rows(run_url_filter(spark, []), [])


def test_weak_page_labels(spark):
    text = prose(1)
    expected = {
        f"<p>{text}</p><script>casino('</p>')</script><!-- pills -->": False,
        f"<p>{text} Casino</p>": True,
        f"<p>{text.replace(' ', '### ')}</p>": True,
        f"<p>short</p><style>{text}": True,
        None: None,
    }
    pages_df = create_df(spark, "html string", [(html,) for html in expected])
    assert_rows(pages_df.select("html", is_low_quality_page()), expected.items())


def test_rule_verdicts_match_sql(sample_corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_corpus.path}/pages.parquet").create_view(
            "pages"
        )
        expected = connection.sql(queries.URL_RULE_VERDICTS_SQL).fetchall()
    result_df = sample_corpus.run(queries.url_verdicts)
    rule_verdict_expr = "IF(rule IS NULL, NULL, verdict)"
    assert_rows(
        result_df.selectExpr("page_id", "host", "path", "rule", rule_verdict_expr),
        expected,
    )
