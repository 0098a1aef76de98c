import re
from itertools import product

import pytest

from lapsewatch.llm.url_filter import apply_url_rules
from lapsewatch.scratch import create_small_df
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    lower,
    rows_equal,
    with_colliding_columns,
)

# All URLs are synthetic test data.
RULES = [
    *(("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")),
    *(("com/fr/", "allow"), ("a.example.org/", "allow"), ("example.org/en", "block")),
    *(
        ("ads.example.com", "block"),
        ("example.com/é", "allow"),
        ("example.com/é", "block"),
    ),
    *((f"host{n}.example.net/", "block") for n in range(600)),
]
HOSTS = (
    "example.org",
    "A.Example.ORG",
    "badexample.org",
    "org",
    "example.org:80",
    "example.org.",
)
HOSTS += ("x.ads.example.com", "example.com", "host7.example.net", "É.example.net", "")
PATHS = (
    "",
    "/",
    "/es",
    "/es/a?b#c",
    "/ES/",
    "/en/12",
    "/en/2",
    "/fr/",
    "?/es/",
    "/é\nx",
    "#/",
)
URLS = [
    *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    *(None, "", "example.org/es/", "://", "x://example.com/fr/://example.org/es/"),
    f"http://{'a.' * 5000}example.org/es/{'b' * 50_000}",
    *["http://example.org/es/hot"] * 100,
]


def plain_verdict(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host, matching_rules = lower(host), []
    for rule, verdict in RULES:
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matching_rules.append(
                (len(rule), verdict == "block", len(domain), rule, verdict)
            )
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def tables(spark, urls, rules):
    pages_df = create_small_df(spark, [(url,) for url in urls], "url string")
    return pages_df, create_small_df(spark, rules, "rule string, verdict string")


def test_verdicts_match_brute_force(spark):
    invalid_rules = [
        (None, "block"),
        ("/es/", "block"),
        ("com/", None),
        ("net/", "maybe"),
    ]
    pages_df, rules_df = tables(spark, URLS, RULES + RULES[:3] + invalid_rules)
    assert rows_equal(
        apply_url_rules(pages_df, rules_df).collect(), map(plain_verdict, URLS)
    )


def test_verdicts_are_unaffected_by_prefix_collisions_and_shuffle_joins(
    spark, as_if_large
):
    pages_df, rules_df = tables(spark, URLS, RULES)
    result = apply_url_rules(
        with_colliding_columns(pages_df), rules_df, prefix_bytes=1
    ).collect()
    assert rows_equal(
        [(row.url, *row[-4:]) for row in result], map(plain_verdict, URLS)
    )
    assert_colliding_columns_preserved(result)


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    (row,) = apply_url_rules(
        *tables(spark, ["http://a.b/c"], []), default="block"
    ).collect()
    assert (row.rule, row.verdict) == (None, "block")
    assert apply_url_rules(*tables(spark, [], RULES)).count() == 0


def test_rejects_rule_exceeding_max_length(spark):
    with pytest.raises(ValueError, match="a rule may have"):
        apply_url_rules(*tables(spark, URLS, [("org/" + "x" * 3000, "block")]))
