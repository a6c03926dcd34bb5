"""Check physical plans for properties that affect scalability, such as shuffles and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from flagpost.analytics import rates, review
from flagpost.operators import threads
from flagpost.operators.layout import COPIES_IN_PLACE, repeat_rows
from flagpost.operators.messages import filter_valid_messages, parse_comments
from flagpost.operators.moderation import hate_rows, moderate
from flagpost.operators.searches import count_items_by_kind, select_videos
from flagpost.operators.threads import flatten, get_selected_comments
from flagpost.plans.moderation import route_hate
from flagpost.schemas import LONG, build_schema
from flagpost.session import written
from flagpost.sources.partitioned import KeyedTable
from flagpost.sources.tables import DataFolder
from tests.support import settings


@pytest.fixture
def data(spark, data_root):
    return DataFolder(spark, data_root / "sf0.001")


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_moderation_has_no_shuffle_python_udf_or_duplicate_expressions(
    data, scorer, plan_of
):
    plan = plan_of(hate_rows(moderate(data.table("video_comments"), scorer)))
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        plan.count("lower(")
        == plan.count("regexp_extract_all(")
        == plan.count("aggregate(")
        == 1
    )


def test_decoding_flattening_and_selecting_need_no_shuffle(data, plan_of):
    searches = data.table("search_responses")
    for df in (
        flatten(data.table("thread_pages")),
        select_videos(searches),
        count_items_by_kind(searches),
    ):
        plan = plan_of(df)
        assert "Exchange" not in plan and plan.count("from_json(") == 1
    assert "Exchange" not in plan_of(
        filter_valid_messages(parse_comments(data.table("comment_messages")))
    )


def test_moderation_supports_predicate_pushdown_and_column_pruning(
    data, scorer, plan_of
):
    results = moderate(data.table("video_comments"), scorer)
    plan = plan_of(results.filter(F.col("video_id") == "v1").select("sentiment"))
    assert (
        "EqualTo(video_id,v1)" in plan
        and "ReadSchema: struct<text:string,video_id:string>" in plan
    )


def test_spike_detection_pushes_down_hate_filter_and_prunes_text(data, plan_of):
    plan = plan_of(rates.detect_spikes(data.table("video_comments")))
    assert "LessThanOrEqual(service_score,-0.6)" in plan and "text" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(data, plan_of):
    comments = data.table("video_comments")
    for df in (
        review.build_review_queue(comments, data.table("moderator_reviews")),
        review.audit_sample(comments),
    ):
        assert re.search("WindowGroupLimit .* Partial", plan_of(df))


def test_route_hate_pushes_down_hate_filter(spark, data, plan_of):
    assert "LessThanOrEqual(service_score,-0.6)" in plan_of(
        route_hate(spark, data.root)
    )


def test_keyed_table_is_read_without_shuffle(spark, out, plan_of):
    table = KeyedTable(spark, out, build_schema(id=LONG), ["id"], "id")
    table.upsert(spark.range(1000), 0)
    table.upsert(spark.range(3), 1)
    assert "Exchange" not in plan_of(table.read())


def test_harvest_parses_once_and_repartitions_only_high_fanout_comments(
    spark, data, plan_of, as_on_a_cluster, monkeypatch
):
    materialized_plans = []
    monkeypatch.setattr(
        threads,
        "written",
        lambda df: materialized_plans.append(plan_of(df)) or written(df),
    )
    downstream_plan = plan_of(
        repeat_rows(
            get_selected_comments(
                data.table("search_responses"), data.table("thread_pages")
            ),
            "times",
        )
    )
    (parse_plan,) = materialized_plans
    assert parse_plan.count("from_json(") == 1 and "hashpartitioning" not in parse_plan
    assert "from_json(" not in downstream_plan and "payload" not in downstream_plan
    low_fanout_plan, high_fanout_plan = downstream_plan.split("RoundRobinPartitioning")
    assert (
        f"<= {COPIES_IN_PLACE})" in low_fanout_plan
        and f"> {COPIES_IN_PLACE})" in high_fanout_plan
    )
