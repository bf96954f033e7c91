from plyflow.llm.queries import URL_RULES
from plyflow.llm.url_rules import index_rules, apply_url_rules, create_rule_table
from tests.llm.corpora import assert_input_columns_preserved, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

# All URLs are synthetic test data.
CASES = {
    "https://WWW.Example.COM/en/a?x=1": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/#top": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    "x://É.org/a.net/es/http://net/es/": (
        "É.org",
        "/a.net/es/http://net/es/",
        None,
        "allow",
    ),
    "http://a.net/es/"
    + "long/" * 20_000: ("a.net", "/es/" + "long/" * 20_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in CASES] * 2),
        "host",
        "rule",
        "verdict",
    )
    result_rows = apply_url_rules(
        pages_df, create_rule_table(spark, URL_RULES)
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result_rows
    } == CASES
    assert len(result_rows) == 2 * len(CASES)
    assert_input_columns_preserved(result_rows)


def test_handles_wildcards_partial_tokens_ties_and_edge_case_rules(spark):
    block_patterns = [
        "ad*.org",
        "*/*.ex",
        "a.io/pri",
        "B.io/(x)+\\E",
        "*/-",
        "tie.io/",
        "tie.io/",
        None,
        "",
    ]
    rules = [
        *(("block", rule) for rule in block_patterns),
        ("allow", "tie.io/"),
        (None, "io"),
    ]
    expected = {
        "x://cdn.adverts.org": "ad*.org",
        "x://bad.org/": None,
        "x://ad.organic/": None,
        "x://c.io/files/setup.exe": "*/*.ex",
        "x://a.io/private": "a.io/pri",
        "x://b.io/(x)+\\E": "B.io/(x)+\\E",
        "x://b.io/xx": None,
        "x://b.io/-": "*/-",
        "x://tie.io/": "tie.io/",
    }
    result_df = apply_url_rules(
        make_df(spark, "url string", [(url,) for url in expected]),
        create_rule_table(spark, rules),
    )
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == {
        url: (rule, "block" if rule else "allow") for url, rule in expected.items()
    }


def test_uses_default_verdict_without_rules(spark):
    result_df = apply_url_rules(
        make_df(spark, "url string", [("x://a.io/",)]),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [(None, "block")]


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark, "token string", [("com",)] * 5 + [("shop",)] * 2 + [("en",)] * 3
    )
    index_df = index_rules(
        create_rule_table(spark, [("block", "shop.com/en/cart"), ("block", "*/")]),
        tokens_df,
    )
    assert collect_sorted_rows(index_df, "rule", "token") == [
        ("*/", ""),
        ("shop.com/en/cart", "shop"),
    ]
