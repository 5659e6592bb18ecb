"""Whole load runs against a made-up service: two good days and a failed one."""

from __future__ import annotations

import datetime as dt
import io
import os

from tests.test_jobs import CATALOG_BODY, HISTORY_BODY, SNAPSHOT_BODY
from tickvault.sources import rest


class Service:
    """Answers as recorded on the request: a catalog, a snapshot, one coin's history."""

    def __call__(self, request):
        if request["coin_id"] == "gone":
            return 404, "not found"
        body = {"/coins/list": CATALOG_BODY, "/coins/markets": SNAPSHOT_BODY}.get(request["source_endpoint"], HISTORY_BODY)
        return (429, "slow down") if request.get("fails") else (200, body)


def test_http_requests_escape_ids_and_carry_the_key(monkeypatch):
    sent = []

    class Answer(io.BytesIO):
        status = 200

    monkeypatch.setattr(rest.urllib.request, "urlopen", lambda request, timeout: sent.append((request, timeout)) or Answer(b"[]"))
    ask = rest.HttpTransport("https://api.example.com/v3/", api_key="made-up-key")
    assert ask({"source_endpoint": "/coins/a b?/market_chart", "params": '{"days": 365}'}) == (200, "[]")
    request, timeout = sent[0]
    assert request.full_url == "https://api.example.com/v3/coins/a%20b%3F/market_chart?days=365"
    assert "made-up-key" in request.headers.values() and timeout == 60
