"""Built-in client factories for the ``connect`` argument of :class:`flagpost.operators.scoring.ClientScorer`."""

import hmac
import http.client
import json
import math
import selectors
import threading
from collections.abc import Callable
from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flagpost.operators.scoring import SCORE_DAMPING, Client, ServiceError
from flagpost.session import scratch_folder
from flagpost.sources.store import Folder, resolve_arrow_filesystem

# Sends a request's body and headers, and returns the status and body of the response.
Post = Callable[[bytes, dict[str, str]], tuple[int, bytes]]
# Creates a Post callable for a service address. Called once per task.
Transport = Callable[[str], Post]

# The Unicode blocks from Greek through Greek Extended.
UNSUPPORTED_CHARACTERS = range(0x370, 0x2000)


def _is_connection_closed(connection: http.client.HTTPSConnection) -> bool:
    """Check whether the server closed the connection. Between requests, the socket is readable only in that case."""
    if connection.sock is None:
        return False
    with selectors.DefaultSelector() as selector:
        selector.register(connection.sock, selectors.EVENT_READ)
        return bool(selector.select(timeout=0))


def https_transport(address: str, timeout: float = 10.0) -> Post:
    """Return a function that posts to ``address`` over one persistent connection per thread.

    The connection is reopened after an error, or before a request if the server closed it while idle.
    """
    url = urlsplit(address)
    thread_local = threading.local()
    if url.scheme != "https":
        raise ValueError(
            "the service's address must start with https://, as credentials are sent to it"
        )

    def post(body: bytes, headers: dict[str, str]) -> tuple[int, bytes]:
        if not hasattr(thread_local, "connection"):
            thread_local.connection = http.client.HTTPSConnection(
                url.netloc, timeout=timeout
            )
        elif _is_connection_closed(thread_local.connection):
            thread_local.connection.close()
        try:
            thread_local.connection.request(
                "POST",
                url._replace(scheme="", netloc="").geturl() or "/",
                body,
                headers,
            )
            response = thread_local.connection.getresponse()
            return response.status, response.read()
        except (OSError, http.client.HTTPException) as error:
            thread_local.connection.close()
            raise ServiceError(
                "TIMEOUT" if isinstance(error, TimeoutError) else "UNAVAILABLE"
            ) from error

    return post


def _parse_score(status: int, body: bytes) -> float:
    try:
        payload = json.loads(body)
        if status != http.client.OK:
            raise ServiceError(payload["error"]["status"])
        return float(
            (payload.get("documentSentiment") or payload["document_sentiment"])["score"]
        )
    except (ValueError, LookupError, TypeError, AttributeError) as error:
        raise ServiceError(
            "BAD_RESPONSE" if status == http.client.OK else f"HTTP_{status}"
        ) from error


def hosted_client(
    address: str, credentials: str | None, transport: Transport = https_transport
) -> Callable[[], Client]:
    """Return a client factory for a hosted sentiment model. Connecting fails without ``credentials``, a bearer token.

    The client posts ``{"document": {"type": "PLAIN_TEXT", "content": text}}``. The response is either
    ``{"documentSentiment": {"score": number}}`` (snake case is also accepted) or ``{"error": {"status": code}}``.
    """

    def connect() -> Client:
        if not (credentials or "").strip():
            raise PermissionError("the sentiment service needs credentials")
        post = transport(address)
        headers = {
            "Content-Type": "application/json",
            "Authorization": f"Bearer {credentials.strip()}",
        }

        def score(text: str) -> float:
            return _parse_score(
                *post(
                    json.dumps(
                        {"document": {"type": "PLAIN_TEXT", "content": text}}
                    ).encode(),
                    headers,
                )
            )

        return score

    return connect


def word_list_client(
    lexicon: DataFrame, max_length: float = 1000
) -> Callable[[], Client]:
    """Return an offline client factory for dry runs. Clients score from a lexicon but reject texts like a hosted model.

    Scoring raises if a text exceeds ``max_length`` code points or contains ``UNSUPPORTED_CHARACTERS``. Each task reads
    the lexicon from a copy in the shared folder, so its size is limited only by task memory.
    """
    url = Folder(
        lexicon.sparkSession, scratch_folder(lexicon.sparkSession, "word-list")
    ).url()
    lexicon.select("term", "valence").write.parquet(url)

    def connect() -> Client:
        filesystem, path = resolve_arrow_filesystem(url)
        valences = dict(
            zip(*pq.read_table(path, filesystem=filesystem).to_pydict().values())
        )

        def score(text: str) -> float:
            if len(text) > max_length:
                raise ServiceError("TOO_LONG")
            if not text.isascii() and any(
                ord(character) in UNSUPPORTED_CHARACTERS for character in text
            ):
                raise ServiceError("UNSUPPORTED_LANGUAGE")
            cleaned = "".join(
                character if character.isalpha() or character == "'" else " "
                for character in text
            )
            total = sum(valences.get(token, 0) for token in cleaned.split())
            return total / math.sqrt(total * total + SCORE_DAMPING)

        return score

    return connect


def offline_transport(lexicon: DataFrame, valid_credentials: str) -> Transport:
    """Return a transport that simulates the hosted model using a lexicon, for dry runs without network access."""
    connect = word_list_client(lexicon, max_length=math.inf)

    def build_error_response(status: int, code: str) -> tuple[int, bytes]:
        return status, json.dumps({"error": {"status": code}}).encode()

    def transport(address: str) -> Post:
        score = connect()

        def post(body: bytes, headers: dict[str, str]) -> tuple[int, bytes]:
            if not hmac.compare_digest(
                headers["Authorization"].encode(),
                f"Bearer {valid_credentials}".encode(),
            ):
                return build_error_response(http.client.UNAUTHORIZED, "UNAUTHENTICATED")
            try:
                payload = {
                    "document_sentiment": {
                        "score": score(json.loads(body)["document"]["content"])
                    }
                }
            except ServiceError as error:
                return build_error_response(http.client.BAD_REQUEST, error.code)
            return http.client.OK, json.dumps(payload).encode()

        return post

    return transport
