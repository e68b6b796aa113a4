"""Jobs without a SQL statement, checked against brute force in Python or against their error bounds."""

import datetime as dt
import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from pushboard.functions.replies import error_message, is_ok
from pushboard.plans import message_jobs, reply_jobs
from pushboard.sinks.push import Reply, reply_error
from pushboard.sources.people_files import parse_person_json


def _messages(folder):
    return pq.read_table(os.path.join(folder, "messages.parquet")).to_pylist()


def _first_arrivals(rows, order):
    best = {}
    for r in rows:
        k = (r["received_at"], order(r))
        if r["msg_id"] not in best or k < best[r["msg_id"]][0]:
            best[r["msg_id"]] = (k, r)
    return [r for _, r in best.values()]


def _nulls_first(v):
    return (0, "") if v is None else (1, v)


def test_extract_hashtags_matches_a_unicode_regex(spark, odd_dir):
    pattern = regex.compile(r"#([\p{L}\p{M}\p{Nd}_]+)")
    firsts = _first_arrivals(_messages(odd_dir), lambda r: _nulls_first(r["text"]))
    want = sorted(
        (r["msg_id"], i, m.group(1))
        for r in firsts if r["text"] is not None
        for i, m in enumerate(pattern.finditer(r["text"]))
    )
    got = sorted(tuple(r) for r in message_jobs.extract_hashtags(spark, odd_dir).collect())
    assert got == want


def test_approx_distinct_authors_within_five_percent(spark, odd_dir):
    rows = _messages(odd_dir)
    exact = {}
    for r in rows:
        text = (r["text"] or "").lower() if r["text"] is not None else None
        if text is None:
            continue
        day = r["created_at"].astimezone(dt.timezone.utc).date()
        for k in ("outage", "launch", "storm"):
            if k in text:
                posts, authors = exact.setdefault((day, k), (set(), set()))
                posts.add(r["msg_id"])
                if r["user"]["id"] is not None:
                    authors.add(r["user"]["id"])
    got = {(r["day"], r["keyword"]): r for r in message_jobs.approx_distinct_authors(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for key, (posts, authors) in exact.items():
        assert got[key]["n_posts"] == len(posts)
        assert abs(got[key]["authors"] - len(authors)) <= 0.05 * len(authors)


def _within_rank(values, q, got):
    values = np.sort(np.asarray(values, dtype=float))
    lo = np.quantile(values, max(q - 0.01, 0), method="inverted_cdf")
    hi = np.quantile(values, min(q + 0.01, 1), method="inverted_cdf")
    return lo - 1e-9 <= got <= hi + 1e-9


def test_ingest_delay_percentiles_within_rank_error(spark, sf_small):
    firsts = _first_arrivals(_messages(sf_small), lambda r: _nulls_first(r["created_at"]))
    per_hour = {}
    for r in firsts:
        hour = r["created_at"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        per_hour.setdefault(hour, []).append((r["received_at"] - r["created_at"]).total_seconds())
    got = message_jobs.ingest_delay_percentiles(spark, sf_small).collect()
    assert len(got) == len(per_hour)
    for row in got:
        values = per_hour[row["hour"].replace(tzinfo=dt.timezone.utc)]
        assert row["n_posts"] == len(values)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            assert _within_rank(values, q, row[col])


def test_reply_latency_percentiles_within_rank_error(spark, odd_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT reply_id, status, elapsed_ms FROM '{odd_dir}/replies.parquet' "
        "WHERE status IS NOT NULL AND elapsed_ms IS NOT NULL"
    ).fetchall()
    classes = {}
    for _, status, ms in rows:
        classes.setdefault(f"{str(status)[0]}xx", []).append(ms)
    got = reply_jobs.reply_latency_percentiles(spark, odd_dir).collect()
    assert {r["status_class"] for r in got} == set(classes)
    for r in got:
        values = classes[r["status_class"]]
        assert r["n_replies"] == len(values)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            assert _within_rank(values, q, r[col])


def test_reply_errors_follow_the_rules(spark):
    # Replies made up for the test, one per rule.
    replies = [
        (200, "OK", "application/json", '{"id":"d1","name":"sales"}', True, None),
        (204, "No Content", None, "", True, None),
        (400, "Bad Request", "application/json; charset=utf-8", '{"error":{"message":"bad row"}}', False, "bad row"),
        (401, "Unauthorized", "application/json", "", False, "Unauthorized"),
        (502, "Bad Gateway", "text/html", "gateway down", False, "gateway down"),
        (500, "Internal Server Error", "application/json", "{}", False, "{}"),
        (400, "Bad Request", "application/json", '{"error": {"message": ', False, '{"error": {"message": '),
        (503, "Service Unavailable", "Application/JSON", '{"error":{"message":"x"}}', False,
         '{"error":{"message":"x"}}'),
        (None, None, None, None, False, "no reply"),
        (403, "Forbidden", "text/plain", "line one\n  line two ", False, "line one\n  line two "),
        *((400, "Bad Request", "application/json", body, False, body) for body in (
            '{"error":{"message":"x"}} trailing', '{"error":{"message":"x"}}],[', '{"error":{"message":"x"}},1',
            '{"error":{"message":5}}', '{"error":{"message":{"a":"x"}}}', '{"error":{"message":null}}', '["x"]', "  ",
            '{"error":{"message":"x"},"error":{"message":"y"}}', '{"error":{"message":"x"},"n":NaN}', '{"error":"x"}',
        )),
        (400, "Bad Request", "application/json", ' {"n":1e999,"error":{"message":" x\\n"}} ', False, " x\n"),
    ]
    assert [reply_error(Reply(*r[:4])) for r in replies if not r[4]] == [r[5] for r in replies if not r[4]]
    df = spark.createDataFrame(
        [r[:4] for r in replies], "status int, status_text string, content_type string, body string"
    )
    got = df.select(
        is_ok(df.status).alias("ok"), error_message(df.status, df.status_text, df.content_type, df.body).alias("e")
    ).collect()
    assert [(g["ok"], g["e"]) for g in got] == [(r[4], r[5]) for r in replies]


def test_json_person_lines_are_parsed_strictly():
    # Lines made up for the test.
    assert parse_person_json('{"name": "Ann", "age": 31, "birthday": "1990-02-28"}') == (
        "ok", "Ann", 31, dt.date(1990, 2, 28)
    )
    assert parse_person_json('  {"name": "A", "name": "B", "age": 31.0} ') == ("ok", "B", None, None)
    assert parse_person_json('{"Name": "A", "age": "31", "birthday": "1990-2-28"}') == ("ok", None, None, None)
    assert parse_person_json('{"age": 99999999999999999999}')[2] is None
    assert parse_person_json('{"age": -9223372036854775808}')[2] == -(2**63)
    assert parse_person_json('{"birthday": "2023-02-29"}')[3] is None
    for bad in ['{"name": NaN}', "{'name': 'a'}", '{"name": "a",}', '[{"name": "a"}]', '{"a": 1} x',
                '{"name": "trunc', "not json at all", '"text"', '\ufeff{"a": 1}']:
        assert parse_person_json(bad)[0] == "rejected", bad
    for blank in ["", "   ", "\t\r\n"]:
        assert parse_person_json(blank)[0] == "blank"


def _people(folder):
    return pq.read_table(os.path.join(folder, "people.parquet")).to_pylist()


def _distinct_key(v):
    if isinstance(v, float):
        if v != v:
            return "NaN"
        if v == 0:
            return 0.0
    return v


def test_column_profile_matches_brute_force(spark, odd_dir):
    from pushboard.plans import people_jobs

    rows = _people(odd_dir)
    got = {r["column_name"]: r for r in people_jobs.column_profile(spark, odd_dir).collect()}
    assert list(got) == list(rows[0].keys())
    for col, r in got.items():
        values = [row[col] for row in rows]
        present = [v for v in values if v is not None]
        assert r["n_rows"] == len(rows)
        assert r["n_null"] == len(values) - len(present)
        floats = [v for v in present if isinstance(v, float)]
        assert r["n_nonfinite"] == sum(1 for v in floats if v != v or v in (float("inf"), float("-inf")))
        assert r["n_distinct"] == len({_distinct_key(v) for v in present}), col


def test_load_people_json_matches_the_line_parser(spark, odd_dir):
    from pushboard.plans import people_jobs

    rows = pq.read_table(os.path.join(odd_dir, "people_json.parquet")).to_pylist()
    lines = {(r["file"], r["line_no"]): r["doc"] for r in rows}
    parsed = [parse_person_json(r["doc"]) for r in rows]  # repeated lines give repeated rows
    want = sorted(
        tuple(map(str, (p[1], p[2], None if p[3] is None else dt.datetime(p[3].year, p[3].month, p[3].day))))
        for p in parsed if p[0] == "ok"
    )
    got = sorted(tuple(map(str, r)) for r in people_jobs.load_people_json(spark, odd_dir).collect())
    assert got == want
    rejected = sorted(k for k, doc in lines.items() if parse_person_json(doc)[0] == "rejected")
    got_rejected = sorted((r["file"], r["line_no"]) for r in people_jobs.reject_people_json(spark, odd_dir).collect())
    assert got_rejected == rejected


def test_encode_rows_matches_the_conformed_values(spark, odd_dir):
    import json

    from pushboard.plans import people_jobs

    rows = {r["person_id"]: r for r in _people(odd_dir)}
    for r in people_jobs.encode_rows(spark, odd_dir).collect():
        obj = json.loads(r["json"])
        src = rows[r["person_id"]]
        assert list(obj) == list(src)
        for k in ("height_cm", "score"):
            v = src[k]
            want = None if v is None or v != v or v in (float("inf"), float("-inf")) else float(v)
            assert obj[k] == want or (want is not None and abs(obj[k] - want) <= 1e-12 * abs(want))
        assert obj["name"] == src["name"] and obj["note"] == src["note"] and obj["visits"] == src["visits"]
        if src["signed_up"] is not None:
            assert obj["signed_up"] == src["signed_up"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        if src["birthday"] is not None:
            assert obj["birthday"] == f"{src['birthday'].isoformat()} 00:00:00"


def test_threads_follow_replies_in_both_directions(spark, odd_dir):
    import os

    from pushboard.operators.messages import reply_threads

    messages = spark.read.parquet(os.path.join(odd_dir, "messages.parquet"))
    chain = [(10**6 + i, 10**6 + i + 1) for i in range(40)] + [(3, 2), (4, 2), (9, 9), (7, 8), (8, 7)]
    made = messages.limit(1).drop("msg_id", "reply_to_id").crossJoin(spark.createDataFrame(chain, "msg_id long, reply_to_id long"))
    every = messages.unionByName(made).select("msg_id", "reply_to_id", "user", "created_at").withColumn("author", F.col("user.id"))
    rows = every.drop("user").collect()
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for r in rows:
        if r["reply_to_id"] is not None:
            a, b = find(r["msg_id"]), find(r["reply_to_id"])
            root[max(a, b)] = min(a, b)
    threads = {}
    for r in rows:
        threads.setdefault(find(r["msg_id"]), []).append(r)
    want = {}
    for of in threads.values():
        posts = {r["msg_id"] for r in of}
        if len(posts) > 1:
            times = [r["created_at"] for r in of]
            want[min(posts)] = (len(posts), len({r["author"] for r in of} - {None}), min(times), max(times))
    got = {r["thread_id"]: tuple(r)[1:] for r in reply_threads(every).collect()}
    assert got == want and got[3][0] == 2 and got[10**6][0] == 40


def test_keyword_windows_count_the_earliest_arrival_of_a_batch(spark):
    from datetime import datetime, timedelta

    from pushboard.operators.messages import keyword_window_counts

    posted = datetime(2026, 11, 1, 12)
    # Made-up posts for the test: each is delivered again and again, the earliest delivery last.
    rows = [(i % 20, posted, posted + timedelta(minutes=100 - i // 20), "storm" if i // 20 == 4 else "launch") for i in range(100)]
    frame = spark.createDataFrame(rows, "msg_id long, created_at timestamp, received_at timestamp, text string")
    for spread in (frame.coalesce(1), frame.repartition(7)):
        assert [(r["keyword"], r["n_posts"]) for r in keyword_window_counts(spread).collect()] == [("storm", 20)]
    assert keyword_window_counts(frame.limit(0)).count() == 0
