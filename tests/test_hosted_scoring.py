"""Test scoring with a hosted model. The endpoint, tokens and responses are fake, and no network calls are made."""

import http.client
import json
import math
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from flagpost.cli import main
from flagpost.jobs.outputs import Outputs
from flagpost.operators.clients import hosted_client, offline_transport
from flagpost.operators.scoring import ServiceError
from flagpost.schemas import STRING, build_schema
from flagpost.streaming.moderation import moderate_with_service
from flagpost.streaming.runner import TO_COMPLETION
from tests.rows import LEXICON, create_input_df, land, message
from tests.support import collect_sorted_rows

ENDPOINT_URL = "https://sentiment.example/v1/analyze?view=short"
SUCCESS_RESPONSE = 200, b'{"documentSentiment": {"score": -0.7, "magnitude": 1.4}}'


@pytest.fixture
def wire(monkeypatch):
    """Replace ``HTTPSConnection`` with a fake that records requests and returns queued ``responses``."""
    state = SimpleNamespace(hosts=[], requests=[], responses=[], closed=0, sock=None)

    class FakeConnection:
        def __init__(self, host, timeout):
            state.hosts.append(host)
            self.sock = state.sock

        def request(self, *request):
            state.requests.append(request)

        def getresponse(self):
            response = state.responses.pop(0)
            if isinstance(response, Exception):
                raise response
            return SimpleNamespace(status=response[0], read=lambda: response[1])

        def close(self):
            state.closed += 1

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    return state


def test_requests_send_bearer_token_and_reuse_connection(wire):
    wire.responses += [SUCCESS_RESPONSE, SUCCESS_RESPONSE]
    client = hosted_client(ENDPOINT_URL, "made-up\n")()
    assert [client("très vile"), client("")] == [-0.7, -0.7]
    method, path, body, headers = wire.requests[0]
    assert (wire.hosts, method, path) == (
        ["sentiment.example"],
        "POST",
        "/v1/analyze?view=short",
    )
    assert json.loads(body) == {
        "document": {"type": "PLAIN_TEXT", "content": "très vile"}
    }
    assert headers["Authorization"] == "Bearer made-up"


@pytest.mark.parametrize(
    ("response", "code"),
    [
        ((429, b'{"error": {"status": "RESOURCE_EXHAUSTED"}}'), "RESOURCE_EXHAUSTED"),
        ((502, b"<html>"), "HTTP_502"),
        ((200, b'{"documentSentiment": {}}'), "BAD_RESPONSE"),
        (TimeoutError(), "TIMEOUT"),
        (http.client.RemoteDisconnected(), "UNAVAILABLE"),
    ],
)
def test_failures_have_error_codes_and_are_not_retried(wire, response, code):
    wire.responses += [response, SUCCESS_RESPONSE]
    client = hosted_client(ENDPOINT_URL, "made-up")()
    with pytest.raises(ServiceError, match=code):
        client("a")
    assert client("b") == -0.7 and len(wire.requests) == 2
    assert wire.closed == isinstance(response, Exception)


def test_connection_closed_by_server_is_not_reused(wire):
    # Simulate the socket with a pipe.
    read_fd, write_fd = os.pipe()
    with open(read_fd, "rb") as wire.sock:
        wire.responses += [SUCCESS_RESPONSE] * 3
        client = hosted_client(ENDPOINT_URL, "made-up")()
        assert [client("a"), client("b"), wire.closed] == [-0.7, -0.7, 0]
        os.close(write_fd)
        assert [client("c"), wire.closed, len(wire.requests)] == [-0.7, 1, 3]


def test_client_rejects_non_https_endpoint():
    with pytest.raises(ValueError, match="https"):
        hosted_client("http://sentiment.example", "made-up")()


@pytest.fixture
def topic(tmp_path):
    payloads = [
        {"text": "VILE"},
        {"text": "nice"},
        {"text": "!"},
        {"text": "vile κακό"},
        b"{",
    ]
    return land(
        tmp_path / "in",
        "comment_messages",
        [message(message_id, payload) for message_id, payload in enumerate(payloads)],
    )


@pytest.mark.parametrize("credentials", [None, " \n"])
def test_missing_credentials_fail_before_writing_output(spark, topic, out, credentials):
    with pytest.raises(PermissionError):
        moderate_with_service(spark, topic, out, ENDPOINT_URL, credentials)
    assert not Path(out).exists()


def test_cli_reads_credentials_from_file(spark, tmp_path, out):
    malformed_input_dir = land(tmp_path / "in", "comment_messages", [message(1, b"{")])
    command = [
        "moderate",
        malformed_input_dir,
        out,
        "--service",
        ENDPOINT_URL,
        "--drain",
    ]
    with pytest.raises(PermissionError):
        main(command)
    (tmp_path / "token").write_text("made-up")
    main([*command, "--credentials", str(tmp_path / "token")])
    assert Outputs(spark, out).rejects.read().count() == 1


@pytest.mark.parametrize(
    ("credentials", "labels", "failures"),
    [
        ("right", ["normal", "hate", "normal", "NA"], ("UNSUPPORTED_LANGUAGE", 1)),
        ("wrong", ["NA"] * 4, ("UNAUTHENTICATED", 4)),
    ],
)
def test_failed_calls_are_stored_counted_and_logged(
    spark, topic, out, caplog, credentials, labels, failures
):
    outputs = Outputs(spark, out, carry=build_schema(error_code=STRING))
    fake_transport = offline_transport(
        create_input_df(spark, "sentiment_lexicon", LEXICON), "right"
    )
    moderate_with_service(
        spark,
        topic,
        outputs,
        ENDPOINT_URL,
        credentials,
        fake_transport,
        mode=TO_COMPLETION,
    )
    rows = collect_sorted_rows(
        outputs.tables.read(), "text", "sentiment", "score", "error_code"
    )
    assert [row[1] for row in rows] == labels
    assert all(
        math.isnan(score) == (code == failures[0]) == (label == "NA")
        for _, label, score, code in rows
    )
    assert (
        collect_sorted_rows(outputs.failed_calls.read()) == [failures]
        and failures[0] in caplog.text
    )
    assert (outputs.alerts.read().count(), outputs.rejects.read().count()) == (
        labels.count("hate"),
        1,
    )
