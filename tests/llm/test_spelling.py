"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pushboard.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if _near(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        rows[word] = (n, len(near), counts[best] if forms[word] else None)
    found = set()
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.add((word, forms[word], root, n, n_near, form_n))
    return found


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abñé") for _ in range(rng.randint(5, 8))) for _ in range(500)}
    counts = {word: 3 * 2 ** rng.randint(0, 6) for word in words}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in found.collect()} == _expected(counts)


def test_variants_of_a_shared_ending_and_of_every_kind_of_edit(spark):
    words = ["action", "auction", "ection", "actions", "xaction", "acton", "bction", "actioñ", "section", "nation"]
    counts = {word: 5 + 7 * i for i, word in enumerate(words)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(row) for row in found.collect()} == _expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße STRAßE don't ÀÉ×÷ÿ àé", None, "", "x" * 200_000, "naïve—naïve naïve", "日本abcde日abcdeĀabcde", "ABCDE1abcde\nabcde" * 3]
    expected = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if c < "\x80" else c for c in word)] += 1
    frame = spark.createDataFrame([(text, 1, "y") for text in texts], "text string, n int, word string")
    counted = {row["word"]: row["n"] for row in spelling.count_words(frame, "text").collect()}
    assert counted == {word: n for word, n in expected.items() if len(word) >= 5 and n >= 3}


def test_no_words_give_no_variants(spark):
    nothing = spark.range(0).select(F.lit(None).cast("string").alias("text"))
    assert spelling.group_variants(spelling.count_words(nothing, "text")).collect() == []


def test_no_vocabulary_is_broadcast(spark):
    words = spark.createDataFrame([("action", 9), ("actions", 4)], "word string, n long")
    for frame in (spelling.near_pairs(words), spelling.group_variants(words)):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
