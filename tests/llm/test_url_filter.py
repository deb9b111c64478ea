import random
from fnmatch import fnmatchcase

from ledgersift.llm import jobs, jobs_sql
from ledgersift.llm.url_filter import (
    apply_url_rules,
    build_rule_index,
    create_rule_table,
)
from tests.compare import assert_rows, get_final_plan, create_dataframe, collect_rows


def _classify_urls(spark, urls, rules, **options):
    pages = create_dataframe(spark, enumerate(urls), "page_id int, url string")
    return [
        row[2:]
        for row in sorted(
            collect_rows(
                apply_url_rules(pages, create_rule_table(spark, rules), **options)
            )
        )
    ]


def test_job_matches_reference_sql_without_python_udfs(spark, medium_data, run_sql):
    result = jobs.url_verdicts(spark, medium_data)
    assert_rows(result, run_sql(jobs_sql.URL_VERDICTS_SQL))
    plan = get_final_plan(result)
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop", "Cartesian")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTPS://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org.net/es/": ("example.org.net", "/es/", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", "block"),
        "a://b.net/c://com/de/": ("b.net", "/c://com/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://com/de/"
        + "a/" * 200_000: ("com", "/de/" + "a/" * 200_000, "com/de/", "block"),
    }
    assert _classify_urls(spark, cases, jobs.URL_RULES) == list(cases.values())


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_text(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    host_parts = ["ad", "s", "cdn", ".", ".", "-"]
    path_parts = ["ad", "s", "7", "/", "/", ".", "+", "é"]
    addresses = [
        (generate_text(host_parts, 5), "/" + generate_text(path_parts, 5))
        for _ in range(1500)
    ]
    patterns = [
        f"{generate_text(host_parts + ['*'], 3)}/{generate_text(path_parts + ['*'], 3)}{generate_text('$', 1)}"
        for _ in range(200)
    ]
    rules = [
        (rng.choice(["allow", "block"]), pattern)
        for pattern in patterns
        if pattern.strip("*/$")
    ]

    def matches_rule(rule, host, path):
        host_pattern, path_pattern = rule.split("/", 1)
        host_matches = (
            not host_pattern
            or fnmatchcase(host, host_pattern)
            or fnmatchcase(host, f"*.{host_pattern}")
        )
        return host_matches and fnmatchcase(
            path,
            (
                f"/{path_pattern[:-1]}"
                if path_pattern.endswith("$")
                else f"/{path_pattern}*"
            ),
        )

    def classify(host, path):
        matching_rules = [
            (len(rule), verdict, rule)
            for verdict, rule in rules
            if matches_rule(rule, host, path)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    expected = [classify(*address) for address in addresses]
    assert len({row[2] for row in expected}) > 30
    assert (
        _classify_urls(
            spark,
            [f"http://{host}{path}" for host, path in addresses],
            rules,
            default="block",
        )
        == expected
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens = create_dataframe(
        spark,
        [("",)] * 6 + [("com",)] * 5 + [("shop",)] * 3 + [("/cart",)],
        "token string",
    )
    rules = create_rule_table(
        spark,
        [
            ("block", rule)
            for rule in ("shop.com/cart/", "shop.com/cart", "*shop.com", "/ad*")
        ],
    )
    expected = {
        "shop.com/cart/": "/cart",
        "shop.com/cart": "shop",
        "*shop.com": "com",
        "/ad*": "",
    }
    assert_rows(
        build_rule_index(rules, tokens).select("rule", "token"), expected.items()
    )


def test_handles_invalid_rules_duplicates_column_conflicts_and_empty_input(spark):
    edge_case_rules = [
        (None, "a.b"),
        ("block", None),
        ("block", ""),
        ("maybe", "x.a.b"),
        ("allow", "A.b"),
        ("block", "a.b"),
    ]
    rules = create_rule_table(spark, edge_case_rules * 2)
    schema = "page_id int, url string, verdict int, token int, row int, winner int"
    pages = create_dataframe(spark, [(None, "s://x.a.b", 1, 2, 3, 4)] * 2, schema)
    assert_rows(
        apply_url_rules(pages, rules),
        [(None, "s://x.a.b", "block", 2, 3, 4, "x.a.b", "", "a.b")] * 2,
    )
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
    assert _classify_urls(spark, ["s://a.b/"], []) == [("a.b", "/", None, "allow")]
