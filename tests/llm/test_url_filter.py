import random
import re

from pyspark.sql import functions as F

from flagpost.llm import plans
from flagpost.llm.url_filter import partition_by_key_range, evaluate_urls
from tests.llm.corpus import to_sorted_tuples, lowercase_ascii, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def judged(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    return evaluate_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    )


def match_url_brute_force(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lowercase_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        host,
        path,
        *(
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        ),
    )


def test_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "block"),
        "example.net/en/": ("", "", None, "block"),
        "http://example.net": ("example.net", "", None, "block"),
        "HTTP://WWW.Example.NET/en/A?x=/y#z": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://Ä.org/fr/\nx?http://example.com/de/": (
            "Ä.org",
            "/fr/\nx",
            "org/fr/",
            "allow",
        ),
        "http://a.org:80/fr/": ("a.org:80", "/fr/", None, "block"),
        "://org/fr/"
        + "x" * 200_000: ("org", "/fr/" + "x" * 200_000, "org/fr/", "allow"),
    }
    rules = [*plans.URL_RULES, (None, "/", "allow"), ("org", "/fr/x", None)]
    result_df = judged(
        spark, [(None, url) for url in cases] * 2, rules, default="block"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [(None, *expected) for expected in cases.values()] * 2
    )


def test_nested_rules_across_range_partitions_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", ""], k=rng.randint(1, 4))
        )
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [
        (page_id, "http://" + "".join(generate_host_and_path()))
        for page_id in range(3000)
    ]
    assert to_sorted_tuples(judged(spark, pages, rules)) == to_sorted_tuples(
        (page_id, *match_url_brute_force(url, rules)) for page_id, url in pages
    )


def test_hot_url_is_spread_across_partitions(spark):
    result_df = judged(
        spark,
        [(page_id, "http://a.example.net/en/") for page_id in range(4000)],
        plans.URL_RULES,
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id(), "rule").count().collect()
    )
    assert {row.rule for row in partition_counts} == {"example.net/en/"} and max(
        row["count"] for row in partition_counts
    ) < 1000


def test_rules_skewed_to_one_host_match_brute_force(spark, as_on_a_cluster):
    rules = [
        ("tube.example", f"/v/{i}", ["allow", "block"][i % 3 > 0])
        for i in range(0, 3000, 2)
    ]
    rules += [
        ("example", "/v/1000/comments/", "allow"),
        ("m.tube.example", "/", "block"),
        ("example", "", "block"),
    ]
    pages = [
        (page_id, f"http://{'m.' * (page_id % 2)}tube.example/v/{page_id}/comments/")
        for page_id in range(1500)
    ]
    assert to_sorted_tuples(judged(spark, pages, rules)) == to_sorted_tuples(
        (page_id, *match_url_brute_force(url, rules)) for page_id, url in pages
    )


def test_many_prefixes_and_long_hot_key_are_spread_across_partitions(spark):
    prefixes_df = spark.range(8000).selectExpr(
        "binary(concat('a/', id, '/')) AS key", "id AS label"
    )
    probes_df = spark.range(8000).selectExpr("id", "binary(repeat('b', 1000)) AS key")
    partition_counts = (
        partition_by_key_range(probes_df, prefixes_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 4000


def test_rule_path_does_not_match_host_labels(spark):
    pages = [(1, "http://a.net/x"), (2, "http://net")]
    assert to_sorted_tuples(
        judged(
            spark,
            pages,
            [("net", "a./x", "block"), ("NET", None, "allow")],
            default="block",
        )
    ) == [
        (1, "a.net", "/x", "net", "allow"),
        (2, "net", "", "net", "allow"),
    ]


def test_empty_pages_or_empty_rules(spark):
    assert judged(spark, [], plans.URL_RULES).count() == 0
    assert to_sorted_tuples(judged(spark, [(1, "a://b/c")], [])) == [
        (1, "b", "/c", None, "allow")
    ]


def test_plan_matches_brute_force(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")[
        "page_id", "url"
    ].collect()
    expected = [
        (page_id, *match_url_brute_force(url, plans.URL_RULES))
        for page_id, url in pages
    ]
    assert to_sorted_tuples(plans.url_verdicts(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
