"""Small synthetic input tables covering edge cases.

The data includes nulls, ties, duplicates and deliberately malformed payloads. It is also skewed: one author, video,
text and message each account for about a third of the rows.
"""

import json
import random

from tests.rows import (
    LEXICON,
    at,
    call,
    item,
    message,
    page,
    post,
    review,
    search,
    stored,
    thread,
)

NAN = float("nan")
USERS = ["hot"] * 6 + ["u1", "U1", "u2", "u3", "u4", "u5", "", "é", "～", "😀", None]
VIDEOS = ["hot"] * 4 + ["v1", "V1", "v2", "v3", "", None]
SCORES = [
    -1.0,
    -0.9,
    -0.9,
    -0.7,
    -0.6,
    -0.6000000238418579,
    -0.5999999,
    -0.2,
    -0.0005,
    0.0,
    -0.0,
    0.2,
    0.6,
    NAN,
    None,
]
TEXT_FRAGMENTS = [
    *[
        "vile",
        "scum",
        "SCUM!",
        "dull",
        "bad",
        "nice",
        "Génial",
        "ma'am",
        "meh",
        "Trash",
        "you",
        "this video",
    ],
    *[
        "I'm",
        "don't",
        "fr",
        "'s",
        "@Sam",
        "@sam_2,",
        "a@b",
        "@@x",
        "𝒜@y",
        "@ΟΔΟΣ",
        "https://a.example/?a=1&b=2",
    ],
    *["awwww", "v1le", "(scummm)", "ｖｉｌｅ", "s*c*u*m"],
    *[
        "<b>",
        "</b >",
        "<>",
        "<",
        "#tag",
        "3.14",
        "²",
        "99🔥",
        "😀",
        "你好世界",
        "ДА",
        "İ",
        '"quoted"',
        "back\\slash",
    ],
]
SEPARATORS = [
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
    "\x1c",
    "&",
    "",
]
# Minutes after the start time, covering ties, quarter-hour, session, day and week boundaries, and a DST transition.
MINUTE_OFFSETS = [
    0,
    0,
    1,
    10,
    15,
    30,
    30,
    59.99,
    60,
    90,
    120.01,
    1439,
    1440,
    1500,
    8970,
    9000,
    10080,
    10081,
    30240,
    50000,
]
MALFORMED_PAYLOADS = [
    b"",
    b"\xff",
    b"null",
    b"[1]",
    b'"text"',
    b"{'text':'a'}",
    b'{"text":"a"} ok',
    b'{"text":"a',
    b'{"a":1,}',
]
INVALID_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    '{"items": [',
    '{"error": {"code": 403}}',
    '{"items": null}',
    '{"items": []} ok',
]


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(
            ["You vile scum, nobody wants you", "you vile  SCUM nobody wants you!"]
        )
    if rng.random() < 0.1:
        return rng.choice([None, "", "nice " * 300])
    return "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(1, 6))
    )


def _generate_messages(
    rng: random.Random, count: int, **extra_fields: list
) -> list[dict]:
    deliveries = []
    for message_id in range(count):
        timestamp = at(rng.choice(MINUTE_OFFSETS)).isoformat()
        timestamp_variants = [timestamp] * 4 + [
            timestamp[:-6] + zone for zone in ("Z", "z", "-08:00", "+05:30", "")
        ]
        fields = {
            "timestamp": rng.choice(
                [*timestamp_variants, "2024-02-30T00:00:00Z", "yesterday", 17, None]
            ),
            "text": rng.choice([_random_text(rng)] * 12 + [5, ["a"]]),
            "user_name": rng.choice(["Kit", "", " 5", "true", None, {"first": "Kit"}]),
            "user_id": rng.choice([*USERS, 7]),
            "video_id": rng.choice([*VIDEOS, False]),
            **{key: rng.choice(values) for key, values in extra_fields.items()},
        }
        body = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        body = rng.choice(
            [body] * 6
            + [f" {body}\n", '{"text": 1, "x": {"a": 1, "a": 2}, ' + body[1:], "{}"]
        )
        payload = (
            rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.12 else body.encode()
        )
        deliveries += [
            message(message_id, payload, rng.choice(MINUTE_OFFSETS))
        ] * rng.choice([1, 1, 1, 2])
    hot_key_payload = {
        "timestamp": at(30).isoformat(),
        "text": "scum",
        "user_id": "hot",
        "video_id": "hot",
        "score": -0.9,
    }
    deliveries += [message(count, hot_key_payload, 30)] * (count // 2)
    rng.shuffle(deliveries)
    return deliveries


def _generate_calls(rng: random.Random, messages: list[dict]) -> list[dict]:
    calls = []
    for call_id in range(260):
        delivery = rng.choice(messages)
        minute = (delivery["publish_time"] - at()).total_seconds() / 60 + rng.choice(
            [-1, 0, 0, 1, 10, 10.001, 200]
        )
        score = rng.choice(
            [None, None, NAN, *SCORES] if minute > 130 else [None, None, NAN, -0.6, 0.5]
        )
        details = {
            "error_code": rng.choice([None, "TIMEOUT", "busy", "OK"]),
            "latency_ms": rng.choice([None, 5, 90]),
        }
        calls.append(
            call(
                call_id,
                rng.choice([delivery["message_id"]] * 15 + [-1]),
                score,
                minute,
                **details,
            )
        )
    return calls


def _generate_searches(rng: random.Random) -> list[dict]:
    def random_item() -> dict | None:
        kind = rng.choice(["video"] * 5 + ["playlist", "channel", "Video"])
        resource_id = rng.choice([*VIDEOS, "unfetched", "gappy", "broken"])
        search_item = item(resource_id, kind, rng.choice([None, "A &amp; B", "C"]))
        return rng.choice([search_item] * 12 + [None, {}])

    def random_response() -> list | str | None:
        return (
            rng.choice(INVALID_RESPONSES)
            if rng.random() < 0.3
            else [random_item() for _ in range(rng.choice([0, 3, 20]))]
        )

    queries = ["cats", " Cats ", "CATS\t", "ΟΔΟΣ", ""]
    searches = [
        search(
            search_id,
            random_response(),
            rng.choice(MINUTE_OFFSETS[:5]),
            rng.choice(queries),
        )
        for search_id in range(24)
    ]
    return [*searches, search(99, None, query="nothing")]


def _generate_pages(rng: random.Random) -> list[dict]:
    def random_comment() -> dict | None:
        return rng.choice(
            [post(_random_text(rng), rng.choice(USERS))] * 15 + [None, {}]
        )

    def random_threads() -> list:
        threads = [
            thread(
                random_comment(),
                *[random_comment() for _ in range(rng.choice([0, 1, 9]))],
                declared=rng.choice([None, 0, 12]),
            )
            for _ in range(rng.randint(0, 4))
        ]
        return threads + rng.choice([[], [], [None], [{}], threads[:1]])

    return [
        *[
            page("hot", page_no, random_threads(), "" if page_no == 10 else "next")
            for page_no in range(14)
        ],
        *[page("v1", page_no, random_threads(), "next") for page_no in range(3)],
        *[page("gappy", page_no, random_threads(), "next") for page_no in (0, 2)],
        *[page("V1", page_no, random_threads()) for page_no in (1, 2)],
        *[
            page("broken", index + 1, payload)
            for index, payload in enumerate(INVALID_RESPONSES)
        ],
        page("broken", 0, random_threads(), "next"),
        page("v2", 0, '{"nextPageToken": "next"}'),
        page("v2", 1, random_threads(), " "),
        page("v3", 0, []),
        page("", 0, random_threads()),
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    comments = [
        stored(
            record_id,
            timestamp=rng.choice(
                [at(rng.choice(MINUTE_OFFSETS))] * 20
                + [None, at(days=-20_000, seconds=0.5)]
            ),
            text=_random_text(rng),
            user_name=rng.choice(["Kit", "Kit", "Kit", "kit", "", None]),
            user_id=rng.choice(USERS),
            user_profile=rng.choice(["https://video.example/kit", "", None]),
            video_id=rng.choice(VIDEOS),
            service_score=rng.choice(SCORES + SCORES[:4]),
            received_at=at(rng.choice(MINUTE_OFFSETS)),
        )
        for record_id in rng.sample(range(600), 500)
    ]
    messages = _generate_messages(rng, 150)
    return {
        "video_comments": comments,
        "comment_messages": messages,
        "alert_messages": _generate_messages(
            rng, 200, score=[-0.9, -1, -0.65, "-0.7", None], sentiment=["hate", 1]
        ),
        "service_calls": _generate_calls(rng, messages),
        "search_responses": _generate_searches(rng),
        "thread_pages": _generate_pages(rng),
        "moderator_reviews": [
            review(
                review_id,
                rng.choice([comments[0]["record_id"], *rng.sample(range(300), 2)]),
                verdict,
                review_id % 3,
            )
            for review_id, verdict in enumerate(rng.choices([True, False, None], k=240))
        ],
        "sentiment_lexicon": LEXICON,
    }
