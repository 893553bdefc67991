"""Tests for the HTTP model client, using a fake API key and stubbed responses (no network)."""

import json
import pickle
from urllib.error import HTTPError

import pytest

from tastetrail.classification.call_log import CallLog
from tastetrail.classification.hosted import ChatEndpoint
from tastetrail.classification.models import Request
from tastetrail.errors import ConfigError
from tests.support import row_multiset, rows, table

URL = "https://models.example.com/v1/chat/completions"
REQUEST = Request(0, ["a"], [None], 'Name the genres of ["a"]', "Name the genres of ")


def make_failing_endpoint(*errors, **options):
    sent_requests = []

    def send(http_request, timeout):
        sent_requests.append(http_request)
        if len(sent_requests) <= len(errors):
            raise errors[len(sent_requests) - 1]
        return b'{"choices": [{"message": {"content": "[]"}}]}'

    return (
        ChatEndpoint(URL, "genres-1", first_pause_seconds=0, send=send, **options),
        sent_requests,
    )


def make_http_error(code):
    return HTTPError(URL, code, "refused", {}, None)


def test_request_includes_prompt_model_and_api_key(monkeypatch):
    monkeypatch.setenv("GENRE_MODEL_KEY", "made-up-key")
    endpoint, sent_requests = make_failing_endpoint(api_key_variable="GENRE_MODEL_KEY")
    assert endpoint(REQUEST) == "[]"
    body = json.loads(sent_requests[0].data)
    assert (body["model"], body["temperature"]) == ("genres-1", 0)
    assert body["messages"] == [
        {"role": "system", "content": "Name the genres of "},
        {"role": "user", "content": '["a"]'},
    ]
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert b"made-up-key" not in pickle.dumps(
        ChatEndpoint(URL, "genres-1", "GENRE_MODEL_KEY")
    )


def test_missing_api_key_fails_fast(monkeypatch):
    monkeypatch.delenv("GENRE_MODEL_KEY", raising=False)
    with pytest.raises(ConfigError, match="GENRE_MODEL_KEY"):
        ChatEndpoint(URL, "genres-1", "GENRE_MODEL_KEY")


def test_transient_errors_are_retried():
    endpoint, sent_requests = make_failing_endpoint(
        make_http_error(429), make_http_error(503), TimeoutError()
    )
    assert (endpoint(REQUEST), len(sent_requests)) == ("[]", 4)


@pytest.mark.parametrize(("code", "attempts"), [(401, 1), (500, 4)])
def test_persistent_errors_are_raised(code, attempts):
    endpoint, sent_requests = make_failing_endpoint(*[make_http_error(code)] * 9)
    with pytest.raises(HTTPError):
        endpoint(REQUEST)
    assert len(sent_requests) == attempts


def test_endpoint_runs_as_model_on_executors(spark, tmp_path):
    def label_first_keyword(http_request, timeout):
        first_keyword = json.loads(
            json.loads(http_request.data)["messages"][1]["content"]
        )[0]
        content = "<think>easy</think>" + json.dumps(
            [{"keyword": first_keyword, "genre": "Action"}]
        )
        return json.dumps({"choices": [{"message": {"content": content}}]}).encode()

    model = ChatEndpoint(URL, "genres-1", send=label_first_keyword).as_model()
    assert model.identity != ChatEndpoint(URL, "genres-2").as_model().identity
    call_log = CallLog(spark, str(tmp_path))
    call_log.classify(
        table(spark, "keyword string", [("k1",), ("k2",)]), ["keyword"], model
    )
    assert rows(call_log.mapping()) == row_multiset(("k1", "Action"))
