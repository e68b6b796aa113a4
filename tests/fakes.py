"""A made-up dashboard service for tests: it spools every call to files and answers from a script."""

from __future__ import annotations

import json
import os
import time
import uuid

from pushboard.sinks.push import Reply


class SpoolService:
    """Records each call as a JSON file; refuses add-rows calls whose body contains ``refuse``."""

    def __init__(self, folder: str, refuse: str | None = None):
        self.folder = folder
        self.refuse = refuse

    def __call__(self, method, url, body, timeout):
        os.makedirs(self.folder, exist_ok=True)
        record = {"t": time.time_ns(), "pid": os.getpid(), "method": method, "url": url, "body": body}
        with open(os.path.join(self.folder, uuid.uuid4().hex + ".json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(record))
        if method == "GET":
            return Reply(200, "OK", "application/json", '{"value":[]}')
        if method == "POST" and "/datasets?" in url:
            return Reply(201, "Created", "application/json", '{"id":"ds-1","name":"x"}')
        if self.refuse is not None and body is not None and self.refuse in body:
            return Reply(400, "Bad Request", "application/json", '{"error":{"message":"bad row"}}')
        return Reply(200, "OK", None, "")

    def calls(self):
        out = []
        for name in os.listdir(self.folder):
            with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                out.append(json.loads(fh.read()))
        return sorted(out, key=lambda c: c["t"])


class OutageService(SpoolService):
    """Made-up service that refuses add-rows calls while the file ``<folder>.down`` exists, but takes the first ``before`` ones."""

    def __init__(self, folder: str, before: int = 0):
        super().__init__(folder)
        self.before = before

    def __call__(self, method, url, body, timeout):
        if method == "POST" and url.endswith("/rows") and os.path.exists(self.folder + ".down"):
            taken = sum(call["url"].endswith("/rows") for call in self.calls())
            if taken >= self.before:
                return Reply(503, "Service Unavailable", None, "")
        return super().__call__(method, url, body, timeout)


def spool_factory(options):
    return SpoolService(options["spool"])


def refusing_factory(options):
    return SpoolService(options["spool"], options["refuse"])


class ListingService(SpoolService):
    """Made-up service that already holds dataset ``Sales`` with table ``Orders`` in the workspace ``Finance``."""

    def __call__(self, method, url, body, timeout):
        reply = super().__call__(method, url, body, timeout)
        if method != "GET":
            return reply
        listed = {
            "/groups": [{"id": "g 1", "name": "Finance"}, {"id": "g2", "name": "Finance"}],
            "/groups/g%201/datasets": [{"id": "d1", "name": "Sales"}, {"id": "d2", "name": "Sales"}],
            "/groups/g%201/datasets/d1/tables": [{"name": "Orders"}],
        }
        found = next((rows for path, rows in listed.items() if url.endswith("/myorg" + path)), [])
        return Reply(200, "OK", "application/json", json.dumps({"value": found}))
