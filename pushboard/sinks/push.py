"""The push target: a dashboard service reached through a caller-supplied ``send``.

``send(method, url, body, timeout)`` performs one HTTP call and returns a
:class:`Reply`. It must be picklable, because batches are delivered from the
executors; credentials, connection pools and retries belong inside it, so
they never appear in options, plans or receipts.

Catalog calls (list groups and datasets, create a dataset, clear a table) run
once on the driver before any batch is sent. Paths follow the service's REST
layout, ``{base}[/groups/{group}]/datasets/{dataset}/tables/{table}/rows``,
with every inserted name percent-encoded.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Callable, Optional
from urllib.parse import quote

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reply:
    status: Optional[int]
    status_text: Optional[str] = None
    content_type: Optional[str] = None
    body: Optional[str] = None

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status <= 299


#: What the service does when a table is full: drop its oldest rows, or refuse new ones.
RETENTION_POLICIES = ("basicFIFO", "none")

Send = Callable[[str, str, Optional[str], float], Reply]


class ServiceError(RuntimeError):
    """A catalog call or a batch was refused by the service."""


def segment(name: str) -> str:
    """Percent-encode one path segment (RFC 3986 unreserved characters kept)."""
    return quote(name, safe="-._~")


def _object(pairs: list[tuple[str, object]]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated key")
    return found


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def reply_error(reply: Reply) -> str:
    """The user-facing error text of a failed reply (same rules as the reply reports)."""
    if reply.status is None:
        return "no reply"
    body = reply.body or ""
    if (reply.content_type or "").startswith("application/json") and body:
        try:
            message = json.loads(body, object_pairs_hook=_object, parse_constant=_no_number, parse_int=float)["error"]["message"]
        except (ValueError, TypeError, LookupError, RecursionError):
            message = None
        return message if isinstance(message, str) else body
    if not body:
        return reply.status_text or ""
    return body


@dataclass(frozen=True)
class PushTarget:
    """A dashboard service root URI and the function that calls it."""

    base_uri: str
    send: Send
    timeout: float = 30.0

    def base(self, group_id: Optional[str] = None) -> str:
        root = self.base_uri.rstrip("/")
        return f"{root}/groups/{segment(group_id)}" if group_id else root

    def rows_url(self, dataset_id: str, table: str, group_id: Optional[str] = None) -> str:
        return f"{self.base(group_id)}/datasets/{segment(dataset_id)}/tables/{segment(table)}/rows"

    def _call(self, method: str, url: str, body: Optional[str] = None) -> dict:
        reply = self.send(method, url, body, self.timeout)
        if not reply.ok:
            raise ServiceError(f"{method} {url} failed: {reply_error(reply)}")
        return json.loads(reply.body) if reply.body else {}

    # -- catalog, on the driver ------------------------------------------------
    def group_id(self, group: Optional[str]) -> Optional[str]:
        """Id of the first listed group named exactly ``group``; never creates one."""
        if group is None:
            return None
        for g in self._call("GET", f"{self.base()}/groups").get("value", []):
            if g.get("name") == group:
                return g.get("id")
        raise ServiceError(f"group {group} not found")

    def dataset_id(self, dataset: str, group_id: Optional[str] = None) -> Optional[str]:
        """Id of the first listed dataset named exactly ``dataset``, or None."""
        for d in self._call("GET", f"{self.base(group_id)}/datasets").get("value", []):
            if d.get("name") == dataset:
                return d.get("id")
        return None

    def tables(self, dataset_id: str, group_id: Optional[str] = None) -> list[str]:
        url = f"{self.base(group_id)}/datasets/{segment(dataset_id)}/tables"
        return [t.get("name") for t in self._call("GET", url).get("value", [])]

    def create_dataset(
        self, dataset: str, tables: dict[str, list[tuple[str, str]]], group_id: Optional[str] = None,
        retention: str = "basicFIFO",
    ) -> str:
        """Create a dataset declaring every table's column list; returns its id."""
        body = json.dumps(
            {
                "name": dataset,
                "tables": [
                    {"name": t, "columns": [{"name": n, "dataType": d} for n, d in cols]} for t, cols in tables.items()
                ],
            }
        )
        url = f"{self.base(group_id)}/datasets?retentionPolicy={retention}"
        return self._call("POST", url, body).get("id")

    def clear(self, dataset_id: str, table: str, group_id: Optional[str] = None) -> None:
        """Remove every row of a pushed table; its column list stays."""
        self._call("DELETE", self.rows_url(dataset_id, table, group_id))

    def replace_columns(
        self, dataset_id: str, table: str, columns: list[tuple[str, str]], group_id: Optional[str] = None
    ) -> None:
        """Replace a pushed table's column list; what happens to stored rows is up to the service."""
        body = json.dumps({"name": table, "columns": [{"name": n, "dataType": d} for n, d in columns]})
        url = f"{self.base(group_id)}/datasets/{segment(dataset_id)}/tables/{segment(table)}"
        self._call("PUT", url, body)

    def prepare(
        self, dataset: str, tables: dict[str, list[tuple[str, str]]], mode: str = "append", group: Optional[str] = None,
        retention: str = "basicFIFO",
    ) -> tuple[Optional[str], str, bool]:
        """Resolve the group and dataset once, creating the dataset if absent; apply the save mode.

        Returns (group id, dataset id, whether rows should be sent): under
        ``ignore`` an existing table receives nothing. Existence is judged per
        table: a dataset that lacks one of the tables is an error, because the
        service has no call to add a table to an existing dataset. ``retention``
        is the policy of a dataset created here; an existing one keeps its own.
        """
        if retention not in RETENTION_POLICIES:
            raise ValueError(f"retention must be one of {RETENTION_POLICIES}")
        gid = self.group_id(group)
        did = self.dataset_id(dataset, gid)
        if did is None:
            return gid, self.create_dataset(dataset, tables, gid, retention), True
        present = set(self.tables(did, gid))
        missing = [t for t in tables if t not in present]
        if missing:
            raise ServiceError(f"table {missing[0]} is not declared in dataset {dataset}")
        if mode == "errorifexists":
            raise ServiceError(f"table {next(iter(tables))} already exists")
        if mode == "ignore":
            return gid, did, False
        if mode == "overwrite":
            for t in tables:
                self.clear(did, t, gid)
        return gid, did, True


RECEIPT_FIELDS = [
    T.StructField("lane", T.IntegerType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("status_text", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
]
