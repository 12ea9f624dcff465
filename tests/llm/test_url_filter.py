import pytest

from riskcube.llm.queries import URL_RULES, page_verdicts
from riskcube.llm.url_filter import Rule, classify_urls
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_parquet_rows,
    table,
    add_conflicting_columns,
)

PAGE_SCHEMA = "url string, spam boolean"

# Synthetic URLs with their expected host, path, rule and verdict.
URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "http://WWW.Example.ORG/es/A?x=/en/1#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("https://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("://org/", "org", "/", "org/", "allow"),
    (
        "http://a.example.org?next=http://b.example.com/de/",
        "a.example.org",
        "",
        None,
        "allow",
    ),
    ("http://example.com:8080/de/", "example.com:8080", "/de/", None, "allow"),
    (
        "http://Ü.example.com/de/\nx#/fr/",
        "Ü.example.com",
        "/de/\nx",
        "com/de/",
        "block",
    ),
    (
        "http://example.com/fr/" + "a1/" * 50_000,
        "example.com",
        "/fr/" + "a1/" * 50_000,
        "com/fr/",
        "allow",
    ),
]


def test_sample_verdicts_match_url_rules(spark, sample_data):
    verdicts = {"org/": "allow", "com/fr/": "allow"}
    verdicts |= dict.fromkeys(
        ["com/de/", "example.org/es/", "example.org/en/1"], "block"
    )
    results_by_page_id = {
        row[0]: row[1:5] for row in collect_rows(page_verdicts(spark, sample_data))
    }
    pages = read_parquet_rows(sample_data, "pages")
    assert len(results_by_page_id) == len(pages)
    for page in pages:
        host, slash, relative_path = (
            page["url"].split("://")[1].split("?")[0].split("#")[0].partition("/")
        )
        rule = max(
            (name for name in verdicts if f".{name}" in f".{host}/{relative_path}"),
            key=len,
            default=None,
        )
        assert results_by_page_id[page["page_id"]][:3] == (
            host,
            slash + relative_path,
            rule,
        )
        assert results_by_page_id[page["page_id"]][3] in (
            [verdicts[rule]] if rule else ["allow", "block"]
        )


def test_handles_edge_case_duplicate_and_long_urls_with_conflicting_columns(spark):
    pages_df = add_conflicting_columns(
        table(spark, "url string", URL_RULE_CASES * 2),
        "host",
        "path",
        "rule",
        "verdict",
        "purity",
    )
    result_df = classify_urls(pages_df, URL_RULES)
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), URL_RULE_CASES * 2
    )
    assert_conflicting_columns_preserved(
        result_df.withColumn("template", result_df["shape"])
    )


def test_templates_generalise_merge_and_block_spam(spark, large_table_plans):
    def generate_pages(pattern, count, spam_count):
        names = [generate_text(i, 4).replace(" ", "") for i in range(count)]
        return [
            ("https://" + pattern.format(n=i, name=name), i < spam_count)
            for i, name in enumerate(names)
        ]

    labelled_rows = [
        *generate_pages("a.example/news/{n}.html", 100, 5),
        *generate_pages("a.example/sport/{n}.html", 100, 7),
        *generate_pages("a.example/user/{name}/likes", 60, 58),
        *generate_pages("a.example/user/{name}/essays", 60, 2),
        *generate_pages("a.example/file/00c0ffee{n}ab", 40, 40),
        *generate_pages("b.example/user/{name}/likes", 60, 1),
        *generate_pages("c.example/x/{n}", 2, 2),
    ]
    expected = {
        "a.example/news/777.html": ("/*/{n}.html", "allow"),
        "a.example/sport/778.html": ("/*/{n}.html", "allow"),
        "a.example/user/newcomer/likes": ("/user/*/likes", "block"),
        "a.example/user/newcomer/essays": ("/user/*/essays", "allow"),
        "a.example/user/friend/likes": ("/user/*/likes", "allow"),
        "a.example/file/deadbeef1234": ("/file/{id}", "block"),
        "b.example/user/newcomer/likes": ("/user/*/likes", "allow"),
        "c.example/x/9": ("/*/*", "allow"),
        "d.example": ("/", "allow"),
    }
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [*labelled_rows, *[(f"https://{url}", None) for url in expected]],
    )
    result_df = classify_urls(
        pages_df, [Rule("allow", "a.example", "/user/friend/")], bad_col="spam"
    ).filter("spam IS NULL")
    result_rows = collect_rows(result_df.select("url", "template", "verdict", "purity"))
    results_by_url = {
        url.removeprefix("https://"): values for url, *values in result_rows
    }
    assert {
        url: tuple(values[:2]) for url, values in results_by_url.items()
    } == expected

    # Label counts for the host, /user, /user/* and /user/*/likes, each including the one label from the rule.
    purity = 0.5
    for spam_count, label_count in [(112, 361), (60, 121), (60, 121), (58, 61)]:
        purity = (spam_count + 4 * purity) / (label_count + 4)
    assert results_by_url["a.example/user/newcomer/likes"][2] == pytest.approx(purity)


def test_empty_input_returns_no_verdicts(spark):
    assert_rows_equal(classify_urls(table(spark, PAGE_SCHEMA, [])), [])
