"""Licence notices in texts.

A paragraph (a line, with those that it is wrapped to) is classified into a licence family by logistic regression
on its words and word pairs, with a class of its own for anything else. A
prediction counts only if the paragraph also holds most of the words of a
notice of that family. The classifier is small and learned on the driver; texts
are handled by built-in functions alone.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Typical notices of each family.
NOTICES = {
    "apache": ("Licensed under the Apache License, Version 2.0", "under the terms of the Apache License 2.0"),
    "mit": ("Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "gpl": ("licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("licensed under the GNU Lesser General Public License, version 3", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "agpl": ("licensed under the GNU Affero General Public License, version 3", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "mpl": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "bsd": ("Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "cc-by": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc0": ("dedicated to the public domain under CC0 1.0", "released into the public domain under the CC0 1.0 Universal license"),
}
#: Each family's names in the lines that source files begin with.
SPDX_NAMES = {
    "apache": "Apache-2.0", "mit": "MIT", "gpl": "GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later",
    "lgpl": "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later", "agpl": "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later",
    "mpl": "MPL-2.0", "bsd": "BSD-2-Clause BSD-3-Clause", "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nc": "CC-BY-NC-4.0", "cc0": "CC0-1.0",
}
NOTICES = {family: (*notices, *(f"SPDX-License-Identifier: {name}" for name in SPDX_NAMES[family].split())) for family, notices in NOTICES.items()}
#: The end of a line of over 50 characters that goes on, in the middle of a sentence, in the next one; that may begin with comment signs.
WRAPPED = r"\n(?<=[^\n]{50}[^\n.!?:;]\n)(?=[ \t]*(?:[#*/;-]+[ \t]*)?[A-Za-z(])"
#: Sentences that speak of licences but name none of these.
OTHERS = (
    "All rights reserved", "See the license file for details", "He lost his driving licence", "The license was renewed by the city",
    "A software license agreement was signed", "Copyright the authors", "Licensed under a commercial agreement", "a license plate",
    "released under a new name", "the general public was invited", "version 3 of the report", "free of charge for any person",
)
UNKNOWN = "unknown"
#: Paragraphs taken from the texts as examples of ordinary ones, and the least share of a notice's words for a match.
ORDINARY_ROWS, SAME_SHARE = 2000, 0.75
#: A paragraph with one of these speaks of a licence, even if it holds no notice.
CUES = "licen[sc]e|permission|public domain|redistribution|public license"
WORD = "[a-z0-9]+(?:[.-][a-z0-9]+)*"


def paragraphs(text: str) -> Column:
    """The lines of a text column; a line that was wrapped is one with those after it."""
    return F.split(F.regexp_replace(text, WRAPPED, " "), "\n")


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` has a row for each gram and a column for each family and the unknown class, the last one."""

    grams: list[str]
    weights: np.ndarray
    bias: np.ndarray


def grams_of(text: str) -> set[str]:
    words = re.findall(WORD, text.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _holds_notice(text: str) -> bool:
    """Whether a paragraph has SAME_SHARE of the grams of any notice."""
    grams = grams_of(text)
    return any(len(own & grams) >= SAME_SHARE * len(own) for own in (grams_of(notice) for family in NOTICES.values() for notice in family))


def signs() -> str:
    """A pattern that finds something in every lower-case paragraph with one of CUES or SAME_SHARE of a notice's grams.

    Such a paragraph lacks few grams of the notice, so it has one of any that are
    more than those: the ones with a cue, and as many of the longest word pairs as it takes.
    """
    pairs = set()
    for grams in (grams_of(notice) for family in NOTICES.values() for notice in family):
        cued = {gram for gram in grams if any(re.search(CUES, word) for word in gram.split())}
        lacking = len(grams) - math.ceil(SAME_SHARE * len(grams))
        others = sorted((gram for gram in grams - cued if " " in gram), key=lambda gram: (-len(gram), gram))
        pairs.update(others[: max(0, lacking + 1 - len(cued))])
    return f"{CUES}|(?<![a-z0-9])(?:{'|'.join('[^a-z0-9]+'.join(map(re.escape, pair.split())) for pair in sorted(pairs))})"


def learn(ordinary: list[str], steps: int = 400, rate: float = 1.0, decay: float = 1e-3) -> LicenseModel:
    """Softmax regression from the notices, other sentences about licences and ``ordinary`` paragraphs.

    Each notice also appears inside ordinary words, as it does in texts. The
    weights are then scaled so that held-out ordinary paragraphs and notices get
    honest chances (temperature calibration).
    """
    families = [*NOTICES, UNKNOWN]
    notices = [(notice, at) for at, family in enumerate(NOTICES) for notice in NOTICES[family]]
    vocabulary = sorted(set().union(*(grams_of(text) for text, _ in notices), *map(grams_of, OTHERS)))
    place = {gram: i for i, gram in enumerate(vocabulary)}
    plain = [text for text in ordinary if not re.search(CUES, text.lower()) and not _holds_notice(text)]
    examples = [*notices, *((f"{text} {plain[i % len(plain)] if plain else ''}", at) for i, (text, at) in enumerate(notices))]
    examples += [(text, len(NOTICES)) for text in (*OTHERS, *plain, "")]
    x, y = np.zeros((len(examples), len(vocabulary))), np.zeros((len(examples), len(families)))
    for row, (text, at) in enumerate(examples):
        x[row, [place[gram] for gram in grams_of(text) if gram in place]] = 1
        y[row, at] = 1
    share = 1 / np.maximum(y.sum(0), 1) @ y.T  # every class weighs the same
    held = np.arange(len(examples)) % 4 == 3

    def chances(scale: float, rows: np.ndarray) -> np.ndarray:
        margin = (x[rows] @ weights + bias) * scale
        odds = np.exp(margin - margin.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    for used in (~held, np.ones(len(examples), bool)):  # first to find the temperature, then from all examples
        weights, bias = np.zeros((len(vocabulary), len(families))), np.zeros(len(families))
        for _ in range(steps):
            slope = (chances(1.0, used) - y[used]) * share[used, None] / share[used].sum()
            weights -= rate * (x[used].T @ slope + decay * weights)
            bias -= rate * slope.sum(0)
        if not used.all():
            loss = {scale: -(share[held] * np.log((chances(scale, held) * y[held]).sum(1) + 1e-12)).sum() for scale in np.geomspace(0.5, 8, 17)}
            best = min(loss, key=loss.get)
    return LicenseModel(vocabulary, weights * best, bias * best)


def train(documents: DataFrame, rows: int = ORDINARY_ROWS) -> LicenseModel:
    """Learn with up to ``rows`` short paragraphs of ``documents`` (doc_id, text) as ordinary ones, in the order of a hash."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(rows)
    first = documents.join(F.broadcast(chosen), "doc_id").select(paragraphs("text").alias("lines"))
    ordinary = first.select(F.substring(F.element_at("lines", -1), 1, 500).alias("line")).where("line != ''").limit(rows)
    return learn([row["line"] for row in ordinary.collect()])


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id``, ``paragraph`` (from 0), ``family`` and ``chance`` of every paragraph that mentions a licence.

    It does so by one of CUES or by most of the words of a notice.
    The family is ``unknown`` where the classifier says so or no notice of the
    predicted family matches. Whole texts are read; a null or empty text has no
    paragraph. A row for each gram and paragraph is summed before it is moved.
    """
    spark = documents.sparkSession
    families = [*NOTICES, UNKNOWN]
    notices = [(grams_of(notice), at) for at, family in enumerate(NOTICES) for notice in NOTICES[family]]
    table = [(gram, model.weights[i].tolist(), [float(gram in grams) for grams, _ in notices]) for i, gram in enumerate(model.grams)]
    weights = spark.createDataFrame(table, "gram string, weights array<double>, in_notice array<double>")

    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # doc_id may be null or repeated
    lines = rows.select("row", "doc_id", F.posexplode(paragraphs("text")).alias("paragraph", "line")).where(F.lower("line").rlike(signs()))
    words = lines.select("row", "doc_id", "paragraph", F.lower("line").rlike(CUES).alias("cued"), F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0)).alias("words"))
    n = F.size("words")
    pairs = F.zip_with(F.slice("words", F.lit(1), n - 1), F.slice("words", F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))
    grams = words.select("row", "doc_id", "paragraph", "cued", F.explode(F.array_distinct(F.concat("words", F.when(n > 1, pairs).otherwise(F.array().cast("array<string>"))))).alias("gram"))
    sums = grams.join(F.broadcast(weights), "gram", "left").groupBy("row", "doc_id", "paragraph", "cued").agg(  # as many weights as the notices have grams
        F.array(*(F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)) + float(model.bias[i]) for i in range(len(families)))).alias("margins"),
        F.array(*(F.coalesce(F.sum(F.col("in_notice")[i]), F.lit(0.0)) / len(grams) for i, (grams, _) in enumerate(notices))).alias("shares"),
    )
    best = sums.where(F.col("cued") | (F.array_max("shares") >= SAME_SHARE)).withColumn("top", F.array_max("margins")).withColumns({
        "predicted": (F.array_position("margins", F.col("top")) - 1).cast("int"),
        "chance": 1 / F.aggregate("margins", F.lit(0.0), lambda total, margin: total + F.exp(margin - F.col("top"))),
    })
    of_notice = F.array(*(F.lit(at) for _, at in notices))
    matches = F.exists(F.arrays_zip(F.col("shares").alias("share"), of_notice.alias("family")), lambda notice: (notice["family"] == F.col("predicted")) & (notice["share"] >= SAME_SHARE))
    family = F.when(matches, F.get(F.array(*map(F.lit, families)), F.col("predicted"))).otherwise(UNKNOWN)
    return best.select("doc_id", "paragraph", family.alias("family"), "chance")
