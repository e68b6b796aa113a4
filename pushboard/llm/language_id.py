"""Language identification from several kinds of evidence.

Each language's chance is the product of what the text, the language declared
in the markup and the address say (Bayes' rule). What an address says is learned
from all rows: languages are counted by host, by address suffix and overall,
and each level is smoothed towards the next wider one, so a rare host leans on
its suffix. A text that fits no known language counts as undetermined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushboard.llm.arrow_text import by_slices, slices, text_bytes
from pushboard.session import checkpointed, ship_package

UNDETERMINED = "und"
#: Classes of three neighbouring bytes, labelled documents to learn each language from, and bytes of text that count as independent.
GRAMS, SAMPLE_ROWS, INDEPENDENT = 1 << 16, 3000, 60
#: The chance that a declared language is the right one, and the rows that a wider level counts for.
DECLARED_RIGHT, WIDER = 0.9, 10.0


@dataclass(frozen=True)
class TextModel:
    """``weights`` holds a row of log chances of three bytes for each language and for undetermined texts, the last one."""

    languages: list[str]
    weights: np.ndarray


#: Digits and signs are alike in all languages; only letters, white space and non-ASCII characters count.
_TELLING = np.array([byte >= 128 or chr(byte).isalpha() or chr(byte).isspace() for byte in range(256)])


def _grams(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each three neighbouring bytes, and whether they tell languages apart."""
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    telling = _TELLING[raw]
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint32)
    mixed = lower[:-2] * np.uint32(0x9E3779B1) + lower[1:-1] * np.uint32(0x85EBCA77) + lower[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> 15)) % GRAMS, telling[:-2] & telling[1:-1] & telling[2:]


def train(documents: DataFrame, rows: int = SAMPLE_ROWS) -> TextModel:
    """Learn every language of ``documents`` (doc_id, text, lang) from about ``rows`` of its texts, or all if it has fewer.

    Texts are drawn by a hash. Bytes are counted by language; only the counts reach the driver.
    """
    ship_package(documents.sparkSession)
    labelled = documents.where("lang is not null and text != ''").select("text", "lang", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("_draw"))
    last = labelled.groupBy("lang").agg(F.greatest(F.lit(float(rows)) / F.count("*"), F.min("_draw")).alias("_last"))
    sample = labelled.join(F.broadcast(last), "lang").where("_draw <= _last").select("text", "lang").repartition("lang")

    def counted(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist())
            for language in np.unique(languages):
                for part in slices(batch.column("text").filter(pa.array(languages == language)), 1 << 20):
                    grams, telling = _grams(text_bytes(part)[0])
                    counts[str(language)] = counts.get(str(language), 0) + np.bincount(grams[telling], minlength=GRAMS)
        for language, count in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([count.astype("<i8").tobytes()])], ["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(counted, "lang string, counts binary").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.frombuffer(row["counts"], "<i8")
    languages = sorted(totals)
    known = [np.log((totals[language] + 0.05) / (totals[language].sum() + 0.05 * GRAMS)) for language in languages]
    return TextModel(languages, np.array([*known, np.full(GRAMS, -np.log(GRAMS))], np.float32))


def text_evidence(text: Column | str, model: TextModel) -> Column:
    """The log chance of a whole text in each language and, last, as an undetermined one. Equal for all if there is no text."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        def rows(part: pa.Array) -> pa.Array:
            raw, bounds = text_bytes(part)
            grams, telling = _grams(raw)
            starts = np.minimum(bounds[:-1], len(grams))
            ends = np.maximum(np.minimum(bounds[1:] - 2, len(grams)), starts)

            def summed(values: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
                return total[ends] - total[starts]

            n = summed(telling)
            sums = [summed(weights[grams] * telling) for weights in model.weights]
            # Neighbouring bytes repeat each other's evidence, so a long text's is limited.
            scaled = np.array(sums).T * (np.minimum(n, INDEPENDENT) / np.maximum(n, 1))[:, None]
            return pa.array(scaled.tolist(), pa.list_(pa.float64()))

        return by_slices(rows, texts, pa.list_(pa.float64()), 1 << 20)

    return evidence.asNondeterministic()(text)


def _best(scores: Column, names: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, names)), (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))


def _counts(names: list[str]) -> Column:
    return F.array(*(F.sum((F.col("seen") == name).cast("double")) for name in names))


def _smoothed(own: str, wider: Column) -> Column:
    """Counts as shares, with the wider level's shares counting for WIDER rows."""
    total = F.aggregate(own, F.lit(WIDER), lambda so_far, count: so_far + count)
    return F.transform(F.zip_with(own, wider, lambda count, share: count + WIDER * share), lambda count: count / total)


def identify(pages: DataFrame, key: str, model: TextModel) -> DataFrame:
    """``key``, ``language`` and ``confidence`` for every row of ``pages``: text, declared, suffix, host.

    ``declared`` is a language code, of which the part before ``-`` or ``_``
    counts; null, empty and unknown codes say nothing. Rows without host or
    suffix share one. Without any text, the other evidence decides.
    """
    ship_package(pages.sparkSession)
    names = [*model.languages, UNDETERMINED]
    code = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^[A-Za-z]+", 0))
    said = F.when(code.isin(model.languages), code)
    weights = F.array(*(F.when(said == name, DECLARED_RIGHT).when(said.isNotNull(), (1 - DECLARED_RIGHT) / len(names)).otherwise(1.0) for name in names))
    blank = {name: F.coalesce(name, F.lit("")) for name in ("suffix", "host")}
    shown = pages.select(key, *(value.alias(name) for name, value in blank.items()), weights.alias("declared"), text_evidence("text", model).alias("of_text"))
    both = F.zip_with("of_text", "declared", lambda text, declared: text + F.log(declared))
    seen = checkpointed(shown.select(key, "suffix", "host", both.alias("scores")).withColumn("seen", _best(F.col("scores"), names)))

    overall = seen.agg(_counts(names).alias("counts")).first()["counts"]
    total = sum(count or 0 for count in overall) + len(names)
    everywhere = F.array(*(F.lit(((count or 0) + 1) / total) for count in overall))
    by_suffix = seen.groupBy("suffix").agg(_counts(names).alias("counts")).select("suffix", _smoothed("counts", everywhere).alias("of_suffix"))
    by_host = seen.groupBy("suffix", "host").agg(_counts(names).alias("counts")).join(by_suffix, "suffix")
    # Stored, so that Spark can split a host with very many rows in the join below.
    prior = checkpointed(by_host.select("suffix", "host", _smoothed("counts", F.col("of_suffix")).alias("prior")))

    fused = seen.join(prior, ["suffix", "host"]).withColumn("scores", F.zip_with("scores", "prior", lambda score, prior: score + F.log(prior)))
    top = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda so_far, score: so_far + F.exp(score - F.array_max("scores")))
    return fused.where(top.isNotNull()).select(key, _best(F.col("scores"), names).alias("language"), (1 / odds).alias("confidence"))


def page_text(html: Column) -> Column:
    """The text of a web page without tags, comments, scripts, styles and menus."""
    return F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|nav|head)\b.*?</\1>|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's ``html`` tag; empty if there is none."""
    return F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
