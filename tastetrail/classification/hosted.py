"""Client for hosted language models that expose a chat-completions HTTP API."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from tastetrail.classification.models import Model, Request
from tastetrail.errors import ConfigError
from tastetrail.storage.stamps import compute_fingerprint


def _send_request(request: urllib.request.Request, timeout: float) -> bytes:
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class ChatEndpoint:
    """HTTP client for a chat-completions endpoint; see :meth:`as_model`.

    The API key is read from the calling process's environment, so it never appears in a task,
    query plan or log. On a cluster, set the variable on the executors as well.
    """

    url: str
    name: str
    api_key_variable: str | None = None
    max_tokens: int = 8000
    timeout_seconds: float = 120.0
    attempts: int = 4
    first_pause_seconds: float = 2.0
    send: Callable[[urllib.request.Request, float], bytes] = _send_request

    def __post_init__(self) -> None:
        self._credentials()

    def as_model(self, **options) -> Model:
        """Return a :class:`Model` whose cached responses are tied to this URL and model name."""
        return Model(
            self, version=f"{self.name}:{compute_fingerprint(self.url)[:16]}", **options
        )

    def __call__(self, request: Request) -> str:
        body = {
            "model": self.name,
            "messages": request.messages,
            "temperature": 0,
            "max_tokens": self.max_tokens,
        }
        http_request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := self._credentials():
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        return json.loads(self._send_patiently(http_request))["choices"][0]["message"][
            "content"
        ]

    def _credentials(self) -> str | None:
        if self.api_key_variable is None:
            return None
        if api_key := os.environ.get(self.api_key_variable):
            return api_key
        raise ConfigError(
            f"the environment variable {self.api_key_variable} is not set"
        )

    def _send_patiently(self, http_request: urllib.request.Request) -> bytes:
        """Retry rate limits, server errors and network failures with exponential backoff."""
        for attempt in range(self.attempts - 1):
            try:
                return self.send(http_request, self.timeout_seconds)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self.send(http_request, self.timeout_seconds)


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, urllib.error.HTTPError):
        return True
    return (
        error.code in (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
