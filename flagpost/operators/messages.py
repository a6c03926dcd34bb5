"""Serialisation and deserialisation of the JSON messages published to topics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from flagpost.functions.instants import format_instant, parse_timestamp
from flagpost.functions.strict_json import (
    is_json,
    member,
    member_types,
    number_value,
    parse_members,
    string_value,
    to_json_bytes,
)
from flagpost.operators.layout import with_column_evaluated_once
from flagpost.schemas import ALERT, COMMENT, MESSAGE, REJECT, STRING, TIMESTAMP
from flagpost.session import built_once


def _payload_text() -> Column:
    return F.try_validate_utf8(F.col("payload").cast("string"))


def _extract_typed_value(value: Column, data_type: DataType) -> Column:
    return (
        string_value(value) if data_type == STRING else number_value(value, data_type)
    )


@built_once
def _build_decoder(
    schema: StructType, needs_text: bool
) -> tuple[Column, dict[str, Column]]:
    parsed = F.col("_parsed")
    reason = F.when(
        parsed.isNull(),
        F.when(_payload_text().isNull(), "bad_utf8")
        .when(is_json(_payload_text()), "not_object")
        .otherwise("bad_json"),
    )
    is_invalid = parsed.isNull()
    if needs_text:
        text = member(parsed, "text")
        is_invalid = string_value(text).isNull()
        reason = reason.when(text.isNull(), "no_text").when(
            is_invalid, "text_not_string"
        )
    fields = {
        field.name: _extract_typed_value(member(parsed, field.name), field.dataType)
        for field in schema
    }
    columns = {
        "payload": F.when(is_invalid, F.col("payload")),
        "reason": reason,
        **fields,
    }
    return parse_members(_payload_text(), schema.names), columns


def _parse(messages: DataFrame, schema: StructType, needs_text: bool) -> DataFrame:
    members, columns = _build_decoder(schema, needs_text)
    return (
        with_column_evaluated_once(messages, "_parsed", members)
        .withColumns(columns)
        .drop("_parsed")
    )


def parse_comments(messages: DataFrame, schema: StructType = COMMENT) -> DataFrame:
    """Parse each payload into comment fields, adding a rejection ``reason`` to invalid messages.

    A payload must be UTF-8 (else ``bad_utf8``), exactly one JSON value (``bad_json``) and an object (``not_object``)
    whose ``text`` is present (``no_text``) and a string (``text_not_string``). Other fields are null unless they match
    their declared type; pass a wider ``schema`` of string and numeric fields to extract more. Only rejected messages
    keep their ``payload``. Split the result with :func:`filter_valid_messages` and :func:`rejected`.
    """
    return _parse(messages, schema, needs_text=True)


def parse_alerts(messages: DataFrame, schema: StructType = ALERT) -> DataFrame:
    """Parse alerts in the same way as :func:`parse_comments`, but accept any JSON object."""
    return _parse(messages, schema, needs_text=False)


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed messages."""
    return parsed.filter(F.col("reason").isNull()).drop("payload", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT.names)


@built_once
def written_at() -> Column:
    """Parse the decoded ``timestamp`` string, returning null if it is invalid."""
    return parse_timestamp(F.col("timestamp"))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. Redeliveries are exact duplicates, so they can be combined map-side before the shuffle."""
    return messages.select(*MESSAGE.names).distinct()


@built_once
def _build_encoder(schema: StructType) -> Column:
    values = [
        format_instant(key).alias(key) if schema[key].dataType == TIMESTAMP else key
        for key in schema.names
    ]
    return to_json_bytes(*values)


def encode_messages(
    records: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``fields``, by default all columns, with a ``payload`` that holds them as one UTF-8 JSON object."""
    schema = records.schema if fields is None else records.select(*fields).schema
    return records.withColumn("payload", _build_encoder(schema)).drop(*schema.names)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count distinct messages per top-level field and JSON type. ``expected`` flags matches to the comment schema."""
    members = messages.select(
        "message_id", "publish_time", member_types(_payload_text()).alias("members")
    )
    return (
        members.distinct()
        .select("publish_time", F.inline_outer("members"))
        .filter(F.col("field").isNotNull())
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
        .withColumn(
            "expected",
            F.col("field").isin(COMMENT.names)
            & F.col("json_type").isin("string", "null"),
        )
    )
