import pytest

from flagpost.cli import main
from flagpost.streaming.alerts import StrikeCounter
from tests.rows import (
    LEXICON,
    item,
    page,
    post,
    review,
    search,
    stored,
    thread,
    write_tables,
)
from tests.support import collect_sorted_rows


def harsh_client():
    return lambda text: -1.0


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(
        tmp_path,
        {
            "search_responses": [search(1, [item("v1")])],
            "thread_pages": [
                page("v1", 0, [thread(post("nice"), post("so\r\nvile 😀"), post(None))])
            ],
            "video_comments": [stored(1, text="vile"), stored(2, text="nice")],
            "moderator_reviews": [review(1, 1, True)],
            "sentiment_lexicon": LEXICON,
        },
    )


@pytest.mark.parametrize("kind", ["", "jsonl:"])
def test_pipeline_runs_end_to_end(spark, tables, out, capsys, kind):
    comments = f"{kind}{out}/comments"
    alerts = f"{kind}{out}/alerts"
    lexicon = f"{tables}/sentiment_lexicon.parquet"
    main(
        [
            "harvest",
            f"{tables}/search_responses.parquet",
            f"{tables}/thread_pages.parquet",
            comments,
        ]
    )
    main(["publish", f"{tables}/video_comments.parquet", comments])
    main(
        [
            "moderate",
            comments,
            f"{out}/moderated",
            "--alerts",
            alerts,
            "--lexicon",
            lexicon,
            "--drain",
        ]
    )
    main(["compact", f"{out}/moderated"])
    main(["consume", alerts, f"{out}/consumed", "--drain", "--show", "5"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/consumed/records"), "text"
    ) == [("so\r\nvile 😀",), ("vile",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/moderated/normal_comments"), "text"
    ) == [("nice",), ("nice",)]
    assert "vile" in capsys.readouterr().out
    main(["track", alerts, f"{out}/strikes", "--table", "strikes", "--drain"])
    assert collect_sorted_rows(
        StrikeCounter(spark, f"{out}/strikes").authors.read(), "user_id", "strikes"
    ) == [("u1", 2)]


def test_watch_pages_uses_custom_client_and_score_cache(spark, tables, out):
    client_args = [
        "--client",
        "tests.test_cli:harsh_client",
        "--score-cache",
        f"{out}/scores",
    ]
    main(
        [
            "watch-pages",
            f"{tables}/thread_pages.parquet",
            f"{out}/pages",
            *client_args,
            "--drain",
        ]
    )
    assert (
        spark.read.parquet(f"{out}/pages/alerts").count()
        == spark.read.parquet(f"{out}/scores").count()
        == 2
    )


@pytest.mark.parametrize("kind", ["classifier", "imitation"])
def test_backfill_scores_with_trained_model(spark, tables, out, kind):
    review_args = (
        ["--reviews", f"{tables}/moderator_reviews.parquet"]
        if kind == "classifier"
        else []
    )
    main(["train", f"{tables}/video_comments.parquet", f"{out}/trained", *review_args])
    model_args = [f"--{kind}", f"{out}/trained/model", "--threshold", "1"]
    main(
        [
            "backfill",
            f"{tables}/video_comments.parquet",
            f"{out}/moderated",
            *model_args,
        ]
    )
    assert spark.read.parquet(f"{out}/moderated/hate_comments").count() == 2


def test_upsert_populates_catalog(spark, tables, out):
    main(["upsert", f"{tables}/search_responses.parquet", out, "--table", "catalog"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/catalog"), "video_id", "searches"
    ) == [("v1", 1)]


def test_run_writes_plan_output(spark, tables, out):
    main(["run", "count_search_kinds", tables, "--output", out])
    assert collect_sorted_rows(spark.read.parquet(out)) == [(1, "cats", 1, 0, 0)]
