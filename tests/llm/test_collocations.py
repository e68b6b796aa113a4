"""Collocations against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from pushboard.llm import collocations


def _expected(rows, top, longest, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [word for word in re.split("[ \t]+", piece) if word]
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, own in counts.items():
        candidates = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        dropped = set()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    if a >= candidates[phrase[i : i + size]]:
                        dropped.add(phrase[i : i + size])
        scored = []
        for phrase, a in candidates.items():
            cuts = [(1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in dropped:
                scored.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def _texts():
    rng = random.Random(11)
    words = ["new", "York", "city", "é", "OF", "the", "日本", "a", "rare-%d", "over", "and"]
    rows = []
    for i in range(600):
        drawn = [rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join((word % i if "%" in word else word) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for word in drawn)
        if i % 3 == 0:
            text += " the quick brown fox jumps over it "
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    return [*rows, ("en", None), ("en", ""), ("xx", " .\n"), ("fr", "the city of " * 20_000)]


@pytest.mark.parametrize("top, least", [(1000, 10), (7, 3)])
def test_collocations_equal_a_plain_count(spark, top, least):
    rows = _texts()
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(6)
    found = collocations.find_collocations(frame, "lang", "text", top, 5, least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(rows, top, 5, least)


def test_no_texts_give_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string"), "lang", "text", 10).collect() == []


def test_states_left_behind_across_batches_keep_their_weight():
    import numpy as np
    import pyarrow as pa

    union = collocations.Union(3, 4)
    paths = np.array([[1, 2, 0], [1, 2, 3], [1, 2, 3], [1, 2, 4], [1, 5, 0], [2, 2, 2]])
    states = [state for i in range(6) for state in union.add(paths[i : i + 1], np.array([3]), pa.array(["en"]))]
    assert sorted([*states, *union.close()]) == [("en", [1, 2, 3], 6)]
