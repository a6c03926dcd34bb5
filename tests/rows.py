"""Builders for small input tables. All comments, names and malformed payloads in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flagpost.schemas import TABLES

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

VALENCES = {
    "vile": -3,
    "scum": -4,
    "dull": -1,
    "bad": -2,
    "nice": 2,
    "génial": 3,
    "ma'am": 1,
    "meh": 0,
    "Trash": -4,
}
LEXICON = [{"term": term, "valence": valence} for term, valence in VALENCES.items()]


def at(minutes: float = 0, **timedelta_kwargs) -> datetime:
    return START_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def create_input_df(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the schema of input table ``name``. Omitted columns are null."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLES[name])


def land(source_dir, name: str, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in a streaming source directory."""
    source_dir = Path(source_dir)
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows),
        source_dir / f"part-{len(list(source_dir.iterdir()))}.parquet",
    )
    return str(source_dir)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored(record_id: int, **columns) -> dict:
    defaults = {
        "timestamp": at(),
        "text": "hello",
        "user_name": "Kit",
        "user_id": "u1",
        "video_id": "v1",
    }
    return {
        "record_id": record_id,
        "service_score": 0.0,
        "received_at": at(),
        **defaults,
        **columns,
    }


def message(message_id: int, payload: bytes | dict, minute: float = 0) -> dict:
    encoded = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return {"message_id": message_id, "publish_time": at(minute), "payload": encoded}


def call(
    call_id: int, message_id: int, score: float | None, minute: float = 0, **columns
) -> dict:
    response = None if score is None else {"document_sentiment": {"score": score}}
    return {
        "call_id": call_id,
        "message_id": message_id,
        "called_at": at(minute),
        "response": response,
        **columns,
    }


def review(
    review_id: int, record_id: int, is_hate: bool | None, minute: float = 0
) -> dict:
    ids = {"review_id": review_id, "record_id": record_id}
    return {
        **ids,
        "reviewer": f"mod{review_id % 5}",
        "reviewed_at": at(minute),
        "is_hate": is_hate,
    }


def item(
    resource_id: str | None, kind: str = "video", title: str | None = None
) -> dict:
    return {
        "id": {"kind": f"youtube#{kind}", f"{kind}Id": resource_id},
        "snippet": {"title": title},
    }


def search(
    search_id: int, items: list | str | None, minute: float = 0, query: str = "cats"
) -> dict:
    payload = json.dumps({"items": items}) if isinstance(items, list) else items
    return {
        "search_id": search_id,
        "query": query,
        "payload": payload,
        "fetched_at": at(minute),
    }


def post(text: str | None, user_id: str | None = "u1") -> dict:
    author = {"authorDisplayName": "Kit", "authorChannelId": {"value": user_id}}
    return {
        "snippet": {
            "textDisplay": text,
            "publishedAt": "2024-03-04T00:00:00Z",
            **author,
        }
    }


def thread(
    top_level_comment: dict | None, *replies: dict | None, declared: int | None = None
) -> dict:
    snippet = {
        "totalReplyCount": len(replies) if declared is None else declared,
        "topLevelComment": top_level_comment,
    }
    return {
        "snippet": snippet,
        **({"replies": {"comments": list(replies)}} if replies else {}),
    }


def page(
    video_id: str, page_no: int, threads: list | str | None, token: str | None = None
) -> dict:
    payload = (
        json.dumps({"nextPageToken": token, "items": threads})
        if isinstance(threads, list)
        else threads
    )
    return {
        "video_id": video_id,
        "page_no": page_no,
        "payload": payload,
        "fetched_at": at(),
    }
