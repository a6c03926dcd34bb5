"""Test parsing of search responses and thread pages. Payloads are synthetic; some are deliberately malformed."""

import json
import random

from flagpost.operators.searches import count_items_by_kind, select_videos
from flagpost.operators.threads import (
    audit_crawls,
    summarize_crawl_pages,
    flatten,
    parse_pages,
)
from tests.rows import create_input_df, item, page, post, search, thread
from tests.support import collect_sorted_rows


def test_only_videos_count_toward_top_ten_limit(spark):
    mixed_items = [
        item("c", "channel"),
        item("v1"),
        item("p", "playlist"),
        item("x", "short"),
    ]
    search_items = mixed_items + [item(f"v{index}") for index in range(2, 13)]
    searches_df = create_input_df(
        spark,
        "search_responses",
        [search(1, search_items), search(2, [item("v1")] * 2), search(3, "{}")],
    )
    assert collect_sorted_rows(count_items_by_kind(searches_df).drop("query")) == [
        (1, 12, 1, 1),
        (2, 2, 0, 0),
        (3, 0, 0, 0),
    ]
    assert sorted(
        collect_sorted_rows(
            select_videos(searches_df), "search_id", "video_rank", "video_id"
        )
    ) == [
        *[(1, rank, f"v{rank}") for rank in range(1, 11)],
        (2, 1, "v1"),
        (2, 2, "v1"),
    ]


def test_flatten_includes_replies_only_when_declared_and_embedded(spark):
    threads = [
        thread(post("answered", "ann"), post("first"), post("second"), declared=9),
        thread(post("none embedded"), declared=3),
        thread(post("none declared"), post("stale"), declared=0),
        thread(None, post("orphan")),
    ]
    comments_df = flatten(
        create_input_df(spark, "thread_pages", [page("v1", 0, threads)])
    )
    assert collect_sorted_rows(
        comments_df, "thread_pos", "reply_pos", "text", "parent_user_id"
    ) == [
        (0, 0, "answered", None),
        (0, 1, "first", "ann"),
        (0, 2, "second", "ann"),
        (1, 0, "none embedded", None),
        (2, 0, "none declared", None),
        (3, 0, None, None),
        (3, 1, "orphan", None),
    ]


def test_crawl_ends_at_first_page_without_next_token(spark):
    pages = [
        *[
            page("complete", page_no, [], token)
            for page_no, token in enumerate(["a", "", "c"])
        ],
        *[
            page("failed", 0, [], "a"),
            page("failed", 1, '{"nextPageToken": "b", "ite'),
            page("failed", 2, []),
        ],
        *[page("gap", 0, [], "a"), page("gap", 2, [], "c")],
        page("open", 0, [], "more"),
    ]
    pages, videos = create_input_df(spark, "thread_pages", pages), [
        "complete",
        "failed",
        "gap",
        "missing",
        "open",
    ]
    assert [
        page_no
        for _, page_no in collect_sorted_rows(
            summarize_crawl_pages(pages), "video_id", "page_no"
        )
    ] == [0, 1, 0, 1, 0, 2, 0]
    audit_df = audit_crawls(
        create_input_df(
            spark, "search_responses", [search(1, [item(video) for video in videos])]
        ),
        pages,
    )
    assert collect_sorted_rows(audit_df, "video_id", "status", "resume_token") == [
        (video, video, "more" if video == "open" else None) for video in videos
    ]


def test_malformed_pages_yield_no_partial_results(spark):
    rng = random.Random(7)
    valid_payload = page(
        "v1",
        0,
        [thread(post('say "hi"'), post("a"), post("b")), thread(post("c"))],
        "next",
    )["payload"]
    malformed_payloads = [
        valid_payload[:length] for length in range(len(valid_payload))
    ]
    for _ in range(5000):
        position = rng.randrange(len(valid_payload))
        mutated_payload = (
            valid_payload[:position]
            + rng.choice(['"', "\\", "{", "}", "[", "]", ",", ":", "\n", ""])
            + valid_payload[position + 1 :]
        )
        try:
            json.loads(mutated_payload)
        except ValueError:
            malformed_payloads.append(mutated_payload)
    parsed_df = parse_pages(
        create_input_df(
            spark,
            "thread_pages",
            [
                page("v1", *indexed_payload)
                for indexed_payload in enumerate(malformed_payloads)
            ],
        )
    )
    assert set(collect_sorted_rows(parsed_df, "readable", "next_token", "items")) == {
        (False, None, None)
    }
