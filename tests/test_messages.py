"""Check decoding and encoding against Python's JSON parser. All payloads are synthetic, many deliberately malformed."""

import json
import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from flagpost.operators.messages import (
    filter_valid_messages,
    encode_messages,
    profile_fields,
    parse_alerts,
    parse_comments,
    rejected,
)
from flagpost.plans import messages as plans
from flagpost.schemas import COMMENT, LONG, build_schema
from tests.awkward import MALFORMED_PAYLOADS
from tests.rows import create_input_df, message, stored
from tests.support import collect_sorted_rows

BACKSLASH = b"\\"
EDGE_CASE_PAYLOADS = [
    *MALFORMED_PAYLOADS,
    *[
        b"{}",
        b'{"text":null}',
        b'{"text":5}',
        b'{"text":"5"}',
        b'{"text":""}',
        b'{"Text":"a"}',
        b'{" text":"a"}',
    ],
    *[
        b'{"text":"a","text":"b"}',
        b'{"text":"a","text":null}',
        b'{"text":[],"text":"b"}',
        b' \t{"text":"a"}\r\n',
    ],
    *[
        b'{"text":"a","user_id":{"k":1,"k":[{"k":2,"k":3}]},"video_id":"v"}',
        b'{"text":"a","seal":1,"damage":"x"}',
    ],
    *[
        b'{"text":"a"}{"text":"b"}',
        b'{"text":"a"},{"text":"b"}',
        b'{"text":"a"}]}',
        b'{"text":"a"}}',
    ],
    *[
        b"{},{}]}",
        b'{}],"list":[{},{"text":"a"}',
        b'{"text":"a"}/**/',
        b'{"text":"a"}\x00',
        b'{"text":"a"}\x0c',
    ],
    *[
        b'{"text":"a","n":NaN}',
        b'{"text":"a","n":01}',
        b'{"text":"a","n":1.}',
        b'{"text":"a","n":+1}',
        b'{text:"a"}',
    ],
    *[
        b'{"text":"a\tb"}',
        b'{"text":"a","x":"a\nb"}',
        b'{"text":"a\\x, "b":1}',
        b'{"text":"a","x":"\\q"}',
    ],
    *[
        b'{"text":"\\\\"}',
        b'{"text":"\\\\\\" x"}',
        b'{"text":"\\"}',
        b'{"text":"\\/"}',
        b'{"text":"a","n":1e999}',
    ],
    *[
        b'{"te' + BACKSLASH + b'u0078t":"' + BACKSLASH + b'u0022 "}',
        b'{"text":"' + BACKSLASH * 2 + b'u0022"}',
    ],
    *[
        b'\xef\xbb\xbf{"text":"a"}',
        b'{"text":"\xc0\xaf"}',
        b'{"text":"\xed\xa0\x80"}',
        b'{"text":"\xef\xbf\xbd"}',
    ],
    *[
        b" ",
        b" null\n",
        b"null null",
        b"1",
        b"-",
        b"true",
        b"tru",
        b'""',
        b"[]",
        b"[1,]",
        b"1,2",
        b'[{"text":"a"}]',
    ],
]


def _reject_json_constant(name):
    raise ValueError(name)


def reference_decode(payload: bytes) -> tuple:
    """Return ``(reason,)`` for a rejected payload, or None followed by the six comment fields for a valid one."""
    try:
        value = json.loads(payload.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return ("bad_utf8",)
    except ValueError:
        return ("bad_json",)
    if not isinstance(value, dict):
        return ("not_object",)
    if not isinstance(value.get("text"), str):
        return ("no_text" if value.get("text") is None else "text_not_string",)
    return (
        None,
        *[
            value[key] if isinstance(value.get(key), str) else None
            for key in COMMENT.names
        ],
    )


def assert_matches_reference_decoder(spark, payloads):
    parsed_df = parse_comments(
        create_input_df(
            spark,
            "comment_messages",
            [message(*id_and_payload) for id_and_payload in enumerate(payloads)],
        )
    )
    actual = {
        row[0]: (None, *row[1:])
        for row in collect_sorted_rows(
            filter_valid_messages(parsed_df), "message_id", *COMMENT.names
        )
    }
    for message_id, payload, reason in collect_sorted_rows(
        rejected(parsed_df), "message_id", "payload", "reason"
    ):
        assert payload == payloads[message_id]
        actual[message_id] = (reason,)
    for message_id, payload in enumerate(payloads):
        assert actual[message_id] == reference_decode(payload), payload


def test_edge_case_payloads_match_reference_decoder(spark):
    assert_matches_reference_decoder(spark, EDGE_CASE_PAYLOADS)


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng = random.Random(1)
    valid_payload = json.dumps(
        {
            "text": 'say "hi" \\',
            "user_id": "u",
            "x": [1.5e3, {"y": None}],
            "video_id": True,
        }
    ).encode()
    payloads = []
    for _ in range(20_000):
        mutated = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(mutated) + 1)
            mutated[offset : offset + rng.randint(0, 2)] = rng.choices(
                b"\"\\{}[],: 0e-\n'tu", k=rng.randint(0, 2)
            )
        payloads.append(bytes(mutated))
    assert_matches_reference_decoder(spark, payloads)


def test_pathological_payloads_do_not_fail_job(spark):
    lone_surrogate = BACKSLASH + b"ud83d"
    payloads = [
        b"[" * 200_000,
        b'{"text":"a","user_id":' + b'{"k":' * 200_000,
        b'{"text":"' + b'\\"' * 500_000,
        b'{"text":"' + b"long " * 1_000_000 + b'"}',
        b'{"text":"'
        + lone_surrogate
        + b'","user_id":["'
        + lone_surrogate
        + b'"],"'
        + lone_surrogate
        + b'":1}',
        b'{"text":"a","user_id":' + b"9" * 400 + b"}",
    ]
    messages = create_input_df(
        spark,
        "comment_messages",
        [message(*id_and_payload) for id_and_payload in enumerate(payloads)],
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            parse_comments(messages), "message_id", "reason"
        )
    ]
    assert reasons == ["bad_json"] * 3 + [None] * 3
    assert ("text", 3) in collect_sorted_rows(
        profile_fields(messages), "field", "messages"
    )


def test_parse_alerts_accepts_any_object_and_nulls_non_numeric_scores(spark):
    payloads = [
        b"{}",
        b'{"score":-1}',
        b'{"score":-6e-1}',
        b'{"score":"-0.7"}',
        b'{"score":true}',
        b'{"score":-1e999}',
    ]
    alerts = create_input_df(
        spark,
        "alert_messages",
        [message(*id_and_payload) for id_and_payload in enumerate(payloads)],
    )
    scores = dict(
        collect_sorted_rows(
            filter_valid_messages(parse_alerts(alerts)), "message_id", "score"
        )
    )
    assert scores == {0: None, 1: -1.0, 2: -0.6, 3: None, 4: None, 5: float("-inf")}


def test_extended_schema_keeps_additional_fields(spark):
    messages = create_input_df(
        spark, "comment_messages", [message(1, {"text": "a", "likes": 2**60 + 1})]
    )
    assert collect_sorted_rows(
        parse_comments(messages, build_schema(COMMENT, likes=LONG)), "text", "likes"
    ) == [("a", 2**60 + 1)]


def test_profile_counts_last_value_of_each_top_level_key(spark):
    payload = b'{"text": 1, "text": "a", "": [], "x": {"y": 1, "y": 2}, "user_id": null, "on": false, "n": "1"}'
    profile = profile_fields(
        create_input_df(spark, "comment_messages", [message(1, payload)] * 2)
    )
    assert collect_sorted_rows(
        profile, "field", "json_type", "messages", "expected"
    ) == [
        ("", "array", 1, False),
        ("n", "string", 1, False),
        ("on", "boolean", 1, False),
        ("text", "string", 1, True),
        ("user_id", "null", 1, True),
        ("x", "object", 1, False),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(st.text(), st.none() | st.text()), min_size=40, max_size=40))
def test_encode_decode_round_trip(spark, values):
    comments = create_input_df(
        spark,
        "video_comments",
        [stored(1, text=text, user_name=name) for text, name in values],
    )
    decoded_df = filter_valid_messages(
        parse_comments(encode_messages(comments.select(*COMMENT.names)))
    )
    assert collect_sorted_rows(decoded_df, "text", "user_name") == collect_sorted_rows(
        comments, "text", "user_name"
    )


def _to_message_fields(row: dict) -> list[tuple]:
    iso_timestamp = row["timestamp"] and row["timestamp"].strftime("%Y-%m-%dT%H:%M:%SZ")
    return [
        (key, iso_timestamp if key == "timestamp" else row[key])
        for key in COMMENT.names
    ]


def test_published_messages_match_stored_comments(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.01"), awkward_dir):
        comments = pq.read_table(f"{data_dir}/video_comments.parquet").to_pylist()
        expected = {row["record_id"]: _to_message_fields(row) for row in comments}
        encoded = collect_sorted_rows(plans.encode_messages(spark, data_dir))
        assert {
            record_id: list(json.loads(payload).items())
            for record_id, payload in encoded
        } == expected

        published = collect_sorted_rows(plans.publish_comments(spark, data_dir))
        actual = [list(json.loads(row[0]).items()) for row in published]
        assert actual == [list(zip(COMMENT.names, row[1:])) for row in published]
        assert sorted(actual, key=repr) == sorted(expected.values(), key=repr)
