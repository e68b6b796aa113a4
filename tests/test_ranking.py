"""Author scores against a direct solution of their equations, and requests played through one at a time."""

import datetime as dt
import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from pushboard.operators import catalog
from pushboard.operators.messages import rank_authors
from pushboard.operators.ranking import link_scores

POSTS = "msg_id long, reply_to_id long, user struct<id: long>"


def solved(rows):
    """{author: (replies drawn, score)} from (msg_id, reply_to_id, author) rows, by solving the linear equations."""
    authors = sorted({author for _, _, author in rows if author is not None})
    place = {author: i for i, author in enumerate(authors)}
    writers = {}
    for msg_id, _, author in rows:
        writers.setdefault(msg_id, set()).add(author)
    answers = {(m, a, b) for m, to, a in rows if a is not None for b in writers.get(to, ()) if b not in (None, a)}
    n = len(authors)
    weight = np.zeros((n, n))
    for (a, b), count in Counter((a, b) for _, a, b in answers).items():
        weight[place[a], place[b]] = count
    given = weight.sum(1, keepdims=True)
    moves = np.where(given > 0, weight / np.where(given > 0, given, 1), 1 / max(n, 1))
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / max(n, 1)))
    return {author: (int(weight[:, i].sum()), scores[i]) for author, i in place.items()}


def assert_ranked(frame, rows):
    assert frame.dtypes == [("author_id", "bigint"), ("n_replies", "bigint"), ("score", "double")]
    got, want = {r[0]: (r[1], r[2]) for r in frame.collect()}, solved(rows)
    assert got.keys() == want.keys() and frame.count() == len(want)
    for author, (drawn, score) in want.items():
        assert got[author][0] == drawn
        assert got[author][1] == pytest.approx(score, rel=5e-4)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_authors_of_the_feed(spark, request, which):
    path = os.path.join(request.getfixturevalue(which), "messages.parquet")
    rows = duckdb.sql(f"""SELECT msg_id, reply_to_id, "user".id FROM '{path}'""").fetchall()
    assert_ranked(rank_authors(spark.read.parquet(path)), rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, 7)],
        [(1, 1, 7), (2, 1, 7), (3, 99, 8), (4, None, None), (5, 4, 8)],  # to oneself, to nothing, to nobody
        [(1, 2, 7), (2, 1, 8), (2, 1, 8), (3, None, 9)],  # a circle of two
        [(0, None, 0)] + [(i, 0, i) for i in range(1, 30)] + [(100 + i, i, 0) for i in range(1, 30)],  # a star, both ways
        [(i, i - 1, i) for i in range(1, 40)],  # a chain
        [(1, None, 7), (1, None, 8), (2, 1, 9), (2, 1, 7)],  # one id with two authors
    ],
    ids=["empty", "single", "none-count", "circle", "star", "chain", "shared-id"],
)
def test_small_feeds(spark, rows):
    # Posts made up for the test.
    frame = spark.createDataFrame([(m, to, None if a is None else (a,)) for m, to, a in rows], POSTS)
    assert_ranked(rank_authors(frame), rows)


def test_weights_divide_what_a_node_passes_on(spark):
    nodes = spark.createDataFrame([(i,) for i in range(3)], "id long")
    links = spark.createDataFrame([(0, 1, 3), (0, 2, 1)], "source long, target long, weight long")
    scores = dict(link_scores(nodes, links).collect())
    assert scores[1] / scores[0] == pytest.approx(1 + 0.85 * 3 / 4, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_requests_take_effect_in_order(spark):
    # Workspaces, tables and requests made up for the test.
    groups = spark.createDataFrame([("g1", "Ops", 0)], "group_id string, group_name string, listed_pos int")
    stored = spark.createDataFrame(
        [("d1", None, "sales", 0, "Orders")], "dataset_id string, group_id string, dataset_name string, listed_pos int, table_name string"
    )
    fine, unusable = (["a", "b"], ["int", "string"]), (["a", "b"], ["int", "map<int,int>"])
    calls = [
        # group, table, mode, rows, batch size, columns
        (None, "Orders", "append", 5, None, fine),
        (None, "Orders", "errorifexists", 7, None, fine),
        (None, "Orders", "overwrite", 3, None, fine),
        (None, "Orders", "overwrite", 100, None, unusable),
        (None, "Orders", "APPEND", 2, 10, fine),
        (None, "Orders", "append", 50, 0, fine),
        ("Ops", "Orders", "upsert", 9, None, fine),
        ("Ops", "Orders", "ignore", 4, None, fine),  # the first valid one creates
        ("Ops", "Orders", "ignore", 6, None, fine),
        ("Ops", "Orders", None, 8, None, fine),
        (None, "Never", "append", 1, None, (["a", "a"], ["int", "int"])),
        ("Lost", "Orders", "append", 1, None, fine),
    ]
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i, start + dt.timedelta(minutes=i // 2), group, "sales", table, mode, "dataframe", size, n, *columns)
        for i, (group, table, mode, n, size, columns) in enumerate(calls)
    ]
    requests = spark.createDataFrame(
        rows[::-1],
        "request_id long, requested_at timestamp, group_name string, dataset_name string, table_name string, mode string, "
        "source string, batch_size int, n_rows long, column_names array<string>, column_types array<string>",
    )
    result = {tuple(r)[:3]: tuple(r)[3:] for r in catalog.replay_requests(requests, groups, stored).collect()}
    assert result == {
        (None, "sales", "Orders"): (True, 5, 3, 3),
        ("g1", "sales", "Orders"): (True, 4, 1, 2),
        (None, "sales", "Never"): (False, 0, 0, 1),
    }
