"""Token files written and read back, against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pushboard.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _rows():
    rng = random.Random(3)
    texts = ["", None, "one", " two  words ", "Ünï cödé 日本", "long text " * 30_000, "one", "<|endoftext|> \n\n\t"]
    texts += [" ".join(rng.choice(["alpha", "beta", "γ", "9"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    ids = list(range(-40, len(texts) - 40))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("end_id, id_bytes", [(0, 2), (70_000, 4)])
def test_files_hold_every_document_in_key_order(spark, workdir, end_id, id_bytes):
    rows = _rows()
    folder = os.path.join(workdir, "tokens")
    frame = spark.createDataFrame([(key, text, "x") for key, text in rows], "`doc id` long, text string, `key` string").repartition(5)
    small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(small, "false")  # else so few rows make a single shard
    try:
        token_files.write_token_files(frame, "doc id", "text", FILE, folder, end_id)
    finally:
        spark.conf.unset(small)
    found = {row["key"]: row for row in token_files.read_token_files(spark, folder).collect()}
    assert len(found) == len(rows)
    library, start = Tokenizer.from_file(FILE), 0
    for key, text in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end_id]
        assert (found[key]["start"], found[key]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(found[key]["tokens"], "<u4").tolist() == ids
        start += len(ids)
    index = spark.read.parquet(f"{folder}/index").orderBy("shard").collect()
    flat = [np.memmap(f"{folder}/{row['name']}.ids", f"<u{id_bytes}", "r") for row in index]
    assert len(index) > 1 and sum(map(len, flat)) == start


def test_repeated_and_null_keys_keep_every_document(spark, workdir):
    folder = os.path.join(workdir, "tokens")
    frame = spark.createDataFrame([(None, "a"), (7, "b"), (None, "a"), (7, "b c"), (-5, None)], "doc_id int, text string")
    token_files.write_token_files(frame, "doc_id", "text", FILE, folder, 0)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [row["key"] for row in found] == [None, None, -5, 7, 7]
    lengths = [row["n_tokens"] for row in found]
    assert sorted(lengths) == [1, 2, 2, 2, 3]
    assert [row["start"] for row in found] == [sum(lengths[:i]) for i in range(5)]


def test_an_empty_table_gives_no_documents(spark, workdir):
    folder = os.path.join(workdir, "tokens")
    token_files.write_token_files(spark.range(0).select("id", F.lit("x").alias("text")), "id", "text", FILE, folder, 0)
    assert token_files.read_token_files(spark, folder).collect() == []
