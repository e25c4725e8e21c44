"""Tests for alert delivery. HTTP requests are mocked; URLs and chat IDs are fake."""

import json
from contextlib import nullcontext
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs

import pytest
from cardsieve.schemas import SCORED_SCHEMA
from cardsieve.sources import chat

WEBHOOK = chat.WebhookTransport(
    "https://chat.invalid/made-up-token/send", "42", attempts=4
)


class FakeChatService:
    """Fake endpoint that raises the given failures in order, one per request, then accepts all later requests."""

    def __init__(self, monkeypatch, *failures: Exception):
        self.failures = list(failures)
        self.requests = []
        self.pauses = []
        monkeypatch.setattr(chat, "urlopen", self.answer)
        monkeypatch.setattr(chat, "sleep", self.pauses.append)

    def answer(self, request, timeout):
        self.requests.append(request)
        if self.failures:
            raise self.failures.pop(0)
        return nullcontext()


def status(code: int, headers: dict | None = None) -> HTTPError:
    return HTTPError(WEBHOOK.url, code, "", headers or {}, None)


def test_webhook_posts_form_data_with_idempotency_key(monkeypatch):
    service = FakeChatService(monkeypatch)
    assert list(WEBHOOK([("0:7", "🔻 a & b")])) == ["delivered"]
    assert parse_qs(service.requests[0].data.decode()) == {
        "chat_id": ["42"],
        "text": ["🔻 a & b"],
    }
    assert service.requests[0].get_header("Idempotency-key") == "0:7"


def test_webhook_retries_rate_limits_and_outages_with_backoff(monkeypatch):
    service = FakeChatService(
        monkeypatch,
        status(429, {"Retry-After": "9"}),
        status(503),
        URLError("unreachable"),
    )
    assert list(WEBHOOK([("1", "text")])) == ["delivered"]
    assert service.pauses == [0, 9, 2, 4]


def test_invalid_message_does_not_block_later_messages(monkeypatch):
    FakeChatService(monkeypatch, status(400))
    assert list(WEBHOOK([("1", "bad"), ("2", "good")])) == ["refused", "delivered"]


@pytest.mark.parametrize(
    "failures", [[status(401)], [status(500)] * 4], ids=["bad token", "lasting outage"]
)
def test_delivery_failure_raises_without_leaking_token(monkeypatch, failures):
    FakeChatService(monkeypatch, *failures)
    with pytest.raises(ConnectionError) as exc_info:
        list(WEBHOOK([("1", "text")]))
    assert "made-up-token" not in f"{exc_info.value} {WEBHOOK}"


def test_file_transport_is_idempotent(tmp_path):
    for _ in range(2):
        assert chat.FileTransport(tmp_path.as_uri())([("0:7", "🔻 text")]) == [
            "delivered"
        ]
    assert [json.loads(file.read_text()) for file in tmp_path.iterdir()] == [
        {"alert_id": "0:7", "text": "🔻 text"}
    ]
