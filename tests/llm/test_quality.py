import time
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flagpost.llm import plans
from flagpost.llm.quality import (
    RULES,
    Profile,
    Rule,
    drop_low_quality,
    first_rejections,
    evaluate_quality,
    order_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    generate_text,
    split_words,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.text("aab  \n\n\t#é", max_size=40), min_size=1, max_size=6))
def test_metrics_match_brute_force(texts):
    profile = Profile(pa.array(texts))
    assert list(zip(*(profile[metric] for metric in BASE_METRIC_COLUMNS))) == list(
        map(by_brute_force, texts)
    )


def test_each_rule_rejects_matching_low_quality_text_and_accepts_prose():
    # Each text is corrupted on purpose.
    words = generate_text(1, 100).split()
    low_quality_texts = {
        "too_short": generate_text(1, 49),
        "repetitive": generate_text(1, 30) + " buy it now" * 20,
        "repeated_lines": generate_text(1, 80) + "\nmenu" * 4,
        "symbol_heavy": "## ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "tiny_words": " ".join(chr(0x4E00 + i) for i in range(60)),
        "huge_words": " ".join(word * 9 for word in words),
    }
    profile = Profile(pa.array([*low_quality_texts.values(), generate_text(1, 50)]))
    assert first_rejections(profile, RULES).to_pylist() == [*low_quality_texts, None]
    assert first_rejections(profile, RULES[::-1]).is_null().to_pylist() == [
        False
    ] * len(low_quality_texts) + [True]


def test_later_rules_skip_rejected_rows():
    evaluated_texts = []

    def rule_spy(profile):
        evaluated_texts.extend(profile.texts.to_pylist())
        return profile["n_words"] < 0

    rules = [Rule("one", lambda text: text["n_words"] == 1), Rule("watch", rule_spy)]
    first_rejections(Profile(pa.array(["a", "a b"])), rules)
    assert evaluated_texts == ["a b"]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(name, delay_seconds, low, high):
        return Rule(
            name,
            lambda text: time.sleep(delay_seconds)
            or (text["n_words"] >= low) & (text["n_words"] < high),
        )

    rules = [
        make_rule("covered", 0.1, 0, 10),
        make_rule("slow", 1, 0, 90),
        make_rule("rare", 0.1, 80, 100),
        make_rule("best", 0.1, 0, 60),
    ]
    df = documents(spark, [generate_text(length, length) for length in range(100)])
    assert [rule.name for rule in order_rules(df, rules, ["n_words"])] == [
        "best",
        "rare",
        "slow",
        "covered",
    ]


def test_edge_case_rows_are_evaluated_and_filtered(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    quality_df = evaluate_quality(df, measures=BASE_METRIC_COLUMNS)
    assert to_sorted_tuples(
        quality_df["doc_id", *BASE_METRIC_COLUMNS]
    ) == to_sorted_tuples(
        (doc_id, *by_brute_force(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert to_sorted_tuples(filtered_df[["doc_id"]]) == to_sorted_tuples(
        (doc_id,) for doc_id in [13, None, -5, 50, 50, 50, 2**62]
    )


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_plan_matches_brute_force_and_labels(spark, sample_dir, sample_rows):
    quality_df = plans.quality_verdicts(spark, sample_dir).cache()
    expected_metrics = [
        (doc_id, *by_brute_force(text)) for doc_id, text, _ in sample_rows
    ]
    assert to_sorted_tuples(quality_df.drop("kept")) == to_sorted_tuples(
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics
    )
    assert quality_df.filter("kept AND base_failed").count() == 0
    labelled_df = quality_df.filter("n_words >= 50").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.2
