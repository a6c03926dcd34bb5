"""Schemas for the input tables, their JSON payloads and the moderation results."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Concatenate the fields of ``base_schemas`` and append ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# One message delivery from a topic. A redelivery is an exact duplicate row.
MESSAGE = build_schema(message_id=LONG, publish_time=TIMESTAMP, payload=BINARY)
REJECT = build_schema(MESSAGE, reason=STRING)

# Messages carry a comment's timestamp as the producer's raw string; tables store it as a TimestampType.
_CONTENT = build_schema(
    text=STRING, user_name=STRING, user_id=STRING, user_profile=STRING, video_id=STRING
)
COMMENT = build_schema(build_schema(timestamp=STRING), _CONTENT)
STORED_COMMENT = build_schema(build_schema(timestamp=TIMESTAMP), _CONTENT)
ALERT = build_schema(COMMENT, score=DOUBLE, sentiment=STRING)
RESULT = build_schema(STORED_COMMENT, score=DOUBLE, sentiment=STRING)

SEARCH_PAYLOAD = build_schema(
    items=ArrayType(
        build_schema(
            id=build_schema(
                kind=STRING, videoId=STRING, playlistId=STRING, channelId=STRING
            ),
            snippet=build_schema(
                title=STRING,
                description=STRING,
                thumbnails=build_schema(default=build_schema(url=STRING)),
            ),
        )
    )
)


def _page_payload_schema(comment_schema: StructType) -> StructType:
    thread_schema = build_schema(
        snippet=build_schema(totalReplyCount=LONG, topLevelComment=comment_schema),
        replies=build_schema(comments=ArrayType(comment_schema)),
    )
    return build_schema(nextPageToken=STRING, items=ArrayType(thread_schema))


PAGE_PAYLOAD = _page_payload_schema(
    build_schema(
        snippet=build_schema(
            publishedAt=STRING,
            textDisplay=STRING,
            authorDisplayName=STRING,
            authorChannelId=build_schema(value=STRING),
            authorChannelUrl=STRING,
        )
    )
)
# Page schema without the comment fields, for jobs that only need pagination tokens and counts.
PAGE_SUMMARY_PAYLOAD = _page_payload_schema(build_schema())

TABLES = {
    "video_comments": build_schema(
        build_schema(record_id=LONG),
        STORED_COMMENT,
        service_score=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "comment_messages": MESSAGE,
    "alert_messages": MESSAGE,
    "service_calls": build_schema(
        call_id=LONG,
        message_id=LONG,
        called_at=TIMESTAMP,
        latency_ms=INT,
        error_code=STRING,
        response=build_schema(
            document_sentiment=build_schema(score=FLOAT, magnitude=FLOAT),
            language=STRING,
        ),
    ),
    "search_responses": build_schema(
        search_id=LONG, query=STRING, payload=STRING, fetched_at=TIMESTAMP
    ),
    "thread_pages": build_schema(
        video_id=STRING, page_no=INT, payload=STRING, fetched_at=TIMESTAMP
    ),
    "moderator_reviews": build_schema(
        review_id=LONG,
        record_id=LONG,
        reviewer=STRING,
        reviewed_at=TIMESTAMP,
        is_hate=BOOLEAN,
    ),
    "sentiment_lexicon": build_schema(term=STRING, valence=INT),
}
