import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flagpost.jobs.moderate import score_through_cache
from flagpost.operators.cleaning import normalize
from flagpost.operators.layout import lookup
from flagpost.operators.moderation import hate_rows, label, moderate, normal_rows
from flagpost.operators.scoring import (
    MAX_INLINE_TERMS,
    ClientScorer,
    LexiconScorer,
    ScoreCache,
)
from flagpost.plans.live import stream_hourly_hate_counts
from flagpost.plans.text import score_with_failures
from tests.awkward import NAN, generate_edge_case_tables
from tests.rows import LEXICON, at, create_input_df, message, stored, write_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_results_equal,
    collect_sorted_rows,
    settings,
)


def comments(spark, *texts):
    return create_input_df(
        spark,
        "video_comments",
        [stored(record_id, text=text) for record_id, text in enumerate(texts)],
    )


def create_counting_scorer(spark):
    call_count = spark.sparkContext.accumulator(0)

    def client(text):
        call_count.add(1)
        return {"none": None, "nan": float("nan"), "vile": -0.9, "nice": 0.5, "": 0.0}[
            text
        ]

    return ClientScorer(lambda: client), call_count


def test_lexicon_scorer_computes_counts_and_score(spark, scorer):
    scored_df = scorer.tally(
        normalize(comments(spark, "VILE, vile and nice", "Trash meh", "!!!", None))
    )
    assert collect_sorted_rows(
        scored_df, "record_id", "tokens", "hits", "valence_sum", "score"
    ) == [
        (0, 4, 3, -4, -4 / math.sqrt(31)),
        (1, 2, 1, 0, 0.0),
        (2, 0, 0, 0, 0.0),
        (3, None, None, None, None),
    ]


def test_lexicon_over_inline_limit_falls_back_to_join(spark, scorer, as_on_a_cluster):
    cleaned_df = normalize(
        create_input_df(
            spark, "video_comments", generate_edge_case_tables()["video_comments"]
        )
    )
    join_scorer = LexiconScorer(
        create_input_df(spark, "sentiment_lexicon", LEXICON), max_inline_terms=3
    )
    assert_results_equal(join_scorer.tally(cleaned_df), scorer.tally(cleaned_df))


def test_streaming_and_client_scoring_support_lexicon_over_inline_limit(
    spark, tmp_path
):
    unused_terms = [
        {"term": f"unused{i}", "valence": 1} for i in range(MAX_INLINE_TERMS)
    ]
    tables = {
        "sentiment_lexicon": [*unused_terms, {"term": "vile", "valence": -1}],
        "video_comments": [stored(1, text="so vile")],
        "comment_messages": [
            message(
                1, {"text": "so vile", "video_id": "v1", "timestamp": at().isoformat()}
            )
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert collect_sorted_rows(score_with_failures(spark, data_dir)) == [
        (1, -0.25, "normal")
    ]
    assert collect_sorted_rows(stream_hourly_hate_counts(spark, data_dir)) == [
        ("v1", at(), 1, 0, -0.25)
    ]


def test_labels_at_the_threshold(spark):
    scores = [-1.0, -0.6000000238418579, -0.6, -0.5999999, 1.0, NAN, None]
    labelled_df = label(
        spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    )
    assert [row[1] for row in collect_sorted_rows(labelled_df, "id", "sentiment")] == [
        "hate"
    ] * 3 + ["normal"] * 2 + ["NA"] * 2
    assert labelled_df.filter(F.isnan("score")).count() == 2


def test_only_the_exact_label_is_routed_as_hate(spark):
    result_df = spark.createDataFrame(
        [("hate",), ("HATE",), ("NA",), ("",), (None,)], "sentiment string"
    )
    assert collect_sorted_rows(hate_rows(result_df)) == [("hate",)]
    assert normal_rows(result_df).count() == 4


def test_failed_call_affects_only_its_row(spark):
    scorer, _ = create_counting_scorer(spark)
    result_df = moderate(
        comments(spark, "vile", "raises", "none", "nan", "nice", "", None).coalesce(1),
        scorer,
    )
    labels = [
        row[1] for row in collect_sorted_rows(result_df, "record_id", "sentiment")
    ]
    assert labels == ["hate", "NA", "NA", "NA", "normal", "normal", "NA"]
    assert collect_sorted_rows(result_df["record_id", "error_code"].dropna()) == [
        (1, "KeyError"),
        (2, "TypeError"),
    ]


def test_client_is_called_once_per_comment_with_downstream_filter(spark):
    scorer, call_count = create_counting_scorer(spark)
    assert (
        len(
            hate_rows(
                moderate(comments(spark, "vile", "vile", "nice", "raises", ""), scorer)
            ).collect()
        )
        == 2
    )
    assert call_count.value == 5


def test_concurrent_calls_assign_scores_to_correct_rows(spark):
    scorer = ClientScorer(lambda: lambda text: len(text) / 100, concurrency=4)
    result_df = moderate(
        comments(spark, *["x" * length for length in range(50)]).coalesce(1), scorer
    )
    assert all(
        score == record_id / 100
        for record_id, score in collect_sorted_rows(result_df, "record_id", "score")
    )


def test_client_initialization_error_fails_job(spark):
    def connect():
        raise PermissionError("no access")

    with pytest.raises(PythonException, match="no access"):
        moderate(comments(spark, "nice"), ClientScorer(connect)).collect()


def test_cache_scores_each_text_once_and_retries_failures(spark, out):
    client_scorer, call_count = create_counting_scorer(spark)
    cache = ScoreCache(client_scorer, out)

    def get_labels(*texts):
        return [
            row[1]
            for row in collect_sorted_rows(
                moderate(comments(spark, *texts), cache), "record_id", "sentiment"
            )
        ]

    assert (get_labels("Vile!", "vile", "", "42", None), call_count.value) == (
        ["hate", "hate", "normal", "normal", "NA"],
        2,
    )
    assert (get_labels("vile", ""), call_count.value) == (["hate", "normal"], 2)
    assert (get_labels("vile", "nice", "raises"), call_count.value) == (
        ["hate", "normal", "NA"],
        4,
    )
    assert (get_labels("nice", "raises"), call_count.value) == (["normal", "NA"], 5)


@pytest.mark.parametrize("layout", [{}, CLUSTER_LIKE_CONF], ids=["small", "salted"])
def test_call_attribution_is_consistent_for_cached_new_and_failed_texts(
    spark, out, layout
):
    client_scorer, call_count = create_counting_scorer(spark)
    cache = ScoreCache(client_scorer, out)
    cases = [
        (stored(1, text="Vile!", received_at=at(1)), (1, -0.9, 3, False)),
        (stored(2, text="vile"), (2, -0.9, 3, True)),
        (stored(2, text="vile"), (2, -0.9, 3, True)),
        (stored(3, text=""), (3, 0.0, 2, False)),
        (stored(4, text="42", received_at=None), (4, 0.0, 2, True)),
        (stored(5, text="nan"), (5, None, 1, True)),
        (stored(5, text="raises"), (5, None, 2, True)),
        (stored(6, text="raises"), (6, None, 2, False)),
        (stored(None, text="nice"), (None, 0.5, 1, None)),
    ]
    rows, expected = map(list, zip(*cases))
    comments_df = create_input_df(
        spark, "video_comments", [*rows, stored(7, text=None)]
    )
    with settings(spark, layout):
        assert (
            collect_sorted_rows(score_through_cache(comments_df.limit(0), cache)) == []
        )
        assert collect_sorted_rows(
            score_through_cache(comments(spark, "vile"), cache)
        ) == [(0, -0.9, 1, True)]
        assert (
            collect_sorted_rows(score_through_cache(comments_df, cache)),
            call_count.value,
        ) == (expected, 5)
        assert (
            collect_sorted_rows(score_through_cache(comments_df, cache)),
            call_count.value,
        ) == (expected, 7)
    assert collect_sorted_rows(spark.read.parquet(out).drop("batch")) == [
        ("", 0.0),
        ("nice", 0.5),
        ("vile", -0.9),
    ]


def test_only_duplicate_texts_are_joined_back_to_comments(
    spark, scorer, out, monkeypatch, capsys
):
    lookup_dfs = []
    monkeypatch.setattr(
        "flagpost.jobs.moderate.lookup",
        lambda *args: lookup_dfs.append(args[1]) or lookup(*args),
    )
    score_through_cache(
        comments(spark, "vile", "Vile!", "nice"), ScoreCache(scorer, out)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "Aggregate" not in plan
    assert collect_sorted_rows(lookup_dfs[0], "preprocessed") == [("vile",)]
