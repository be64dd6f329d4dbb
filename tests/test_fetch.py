"""Lookups run through an injected transport; nothing here opens a socket."""

from __future__ import annotations

import http.client
import io
import json
import urllib.error
import urllib.request

import pytest

from quire.sources import fetch


def test_fetch_uses_transport_for_every_non_blank_title(spark):
    titles = spark.createDataFrame(
        [(1, "Ash"), (2, "  "), (3, None), (4, "Dawn (II)"), (5, "Busy")], "seq long, title string"
    )

    # A made-up poem service: one poem, one busy reply, and 404 for the rest.
    def transport(title):
        if title == "Ash":
            return 200, json.dumps([{"author": "Ada Vale", "title": "Ash", "linecount": "1", "lines": ["so be it"]}])
        if title == "Busy":
            return 503, "<html>busy</html>"
        return 404, None

    rows = {r.seq: r for r in fetch.fetch_poems(titles, transport, concurrency=2).collect()}
    assert set(rows) == {1, 4, 5}
    assert rows[1].status == 200 and json.loads(rows[1].body)[0]["title"] == "Ash"
    assert (rows[4].status, rows[4].body) == (404, None)
    assert rows[5].status == 503 and rows[5].fetched_at is not None


def test_replay_answers_from_the_recorded_log(spark, sf001):
    from quire.sources.corpus import open_corpus

    c = open_corpus(spark, sf001)
    replayed = fetch.replay_lookups(c.title_catalog, c.responses)
    assert replayed.count() == c.title_catalog.filter("title is not null and trim(title) <> ''").count()
    answered = replayed.filter("status is not null").select("seq").distinct().count()
    assert answered == c.responses.join(c.title_catalog, "seq", "left_semi").select("seq").distinct().count()


class Reply(io.BytesIO):
    """A made-up answer of the poem service."""

    status = 200


def failure(code: int, body: bytes = b"busy") -> urllib.error.HTTPError:
    return urllib.error.HTTPError("http://poems.invalid", code, "made up", None, io.BytesIO(body))


@pytest.fixture
def service(monkeypatch):
    """Answers requests from a list instead of the network, and notes addresses and waits."""

    class Service:
        answers, urls, waits = [], [], []

        def urlopen(self, url, timeout):
            self.urls.append(url)
            answer = self.answers.pop(0)
            if isinstance(answer, Exception):
                raise answer
            return Reply(answer)

    fake = Service()
    fake.answers, fake.urls, fake.waits = [], [], []
    monkeypatch.setattr(urllib.request, "urlopen", fake.urlopen)
    monkeypatch.setattr(fetch.time, "sleep", fake.waits.append)
    return fake


def test_a_title_is_one_path_segment(service):
    service.answers = ["[é]".encode()]
    assert fetch.http_transport("http://poems.invalid/")("Ode: été / ?&") == (200, "[é]")
    assert service.urls == ["http://poems.invalid/title/Ode%3A%20%C3%A9t%C3%A9%20%2F%20%3F%26"]
    assert service.waits == []


@pytest.mark.parametrize("first", [failure(503), failure(429), TimeoutError("slow"), http.client.IncompleteRead(b"[")])
def test_busy_and_broken_replies_are_tried_again(service, first):
    service.answers = [first, failure(500), b"[]"]
    assert fetch.http_transport("http://poems.invalid", backoff=0.5)("Ash") == (200, "[]")
    assert service.waits == [0.5, 1.0]


def test_other_errors_are_final(service):
    service.answers = [failure(404, b"\xffnone"), b"[]"]
    assert fetch.http_transport("http://poems.invalid")("Ash") == (404, "�none")
    assert len(service.urls) == 1


def test_the_last_failure_is_returned(service):
    service.answers = [failure(503), failure(503), ConnectionResetError("gone"), b"[]"]
    assert fetch.http_transport("http://poems.invalid", retries=2)("Ash") == (0, "gone")
    assert len(service.urls) == 3 and len(service.waits) == 2  # no wait after the last try
