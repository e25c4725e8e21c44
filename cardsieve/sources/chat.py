"""Transports that deliver messages to a chat service. They run on the executors, one batch at a time."""

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from http import HTTPStatus
from time import sleep
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERED = "delivered"
REFUSED = "refused"
INTERRUPTED = "interrupted"

# Takes (alert id, text) pairs and returns their statuses in order. Raises OSError if delivery cannot continue.
Transport = Callable[[Sequence[tuple[str, str]]], Iterable[str]]


@dataclass(frozen=True)
class WebhookTransport:
    """Posts each message as a form with `chat_id` and `text`. The URL may contain a token and is treated as a secret.

    Rate limits and outages are retried with exponential backoff, up to `attempts` tries. An invalid message (HTTP 400)
    is marked as refused and does not block the others. Any other rejection, such as a bad token, stops delivery.
    """

    url: str = field(repr=False)
    chat_id: str
    attempts: int = 6
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 30.0

    def __call__(self, messages: Sequence[tuple[str, str]]) -> Iterator[str]:
        return (self._post(alert_id, text) for alert_id, text in messages)

    def _post(self, alert_id: str, text: str) -> str:
        form_data = urlencode({"chat_id": self.chat_id, "text": text}).encode()
        request = Request(self.url, form_data, {"Idempotency-Key": alert_id})
        backoff_seconds = 0.0
        for attempt in range(self.attempts):
            sleep(backoff_seconds)
            backoff_seconds = self.first_pause_seconds * 2**attempt
            try:
                with urlopen(request, timeout=self.timeout_seconds):
                    return DELIVERED
            except HTTPError as error:
                if error.code == HTTPStatus.BAD_REQUEST:
                    return REFUSED
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    raise ConnectionError(
                        f"the chat service answered {error.code}"
                    ) from None
                retry_after = error.headers.get("Retry-After", "")
                backoff_seconds = (
                    float(retry_after) if retry_after.isdigit() else backoff_seconds
                )
            except OSError:
                continue
        raise ConnectionError(
            f"the chat service did not take a message in {self.attempts} attempts"
        )


@dataclass(frozen=True)
class FileTransport:
    """Writes messages as JSON Lines to a shared directory, for a relay to forward to the chat service.

    Intended for clusters without outbound internet access. Files are published atomically and named by
    content hash, so resending the same batch is idempotent.
    """

    uri: str

    def __call__(self, messages: Sequence[tuple[str, str]]) -> list[str]:
        payload = "".join(
            json.dumps({"alert_id": alert_id, "text": text}) + "\n"
            for alert_id, text in messages
        ).encode()
        file_system, output_dir = FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        file_system.create_dir(output_dir)
        temp_path = f"{output_dir}/.{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            file.write(payload)
        file_system.move(temp_path, f"{output_dir}/{sha256(payload).hexdigest()}.jsonl")
        return [DELIVERED] * len(messages)


def make_arrow_sender(
    transport: Transport,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that sends each row's `message` and appends its `status`.

    If the service fails, the task still succeeds, so earlier delivery receipts are preserved. The failed
    message is marked as interrupted, with the reason, and the task's remaining rows get no receipt.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages = list(
                zip(
                    batch["alert_id"].to_pylist(),
                    batch["message"].to_pylist(),
                    strict=True,
                )
            )
            statuses = []
            try:
                for status in transport(messages):
                    statuses.append(status)
            except OSError as error:
                yield _with_statuses(batch, [*statuses, f"{INTERRUPTED}: {error}"])
                return
            yield _with_statuses(batch, statuses)

    return send_batches


def _with_statuses(batch: pa.RecordBatch, statuses: Sequence[str]) -> pa.RecordBatch:
    return batch.slice(0, len(statuses)).append_column(
        "status", pa.array(statuses, pa.string())
    )
