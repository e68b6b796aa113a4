"""A cleaning pipeline for training documents, from raw texts to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again before the next one. All but the last keep the columns
of ``documents`` (doc_id, text, lang, source, n_chars) and any further ones,
whatever their names. Nulls are allowed in every column and a null text counts
as empty. Rows that repeat a doc_id count as one document: all stay or all go,
except that the quality classifier judges each row by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushboard.llm import jobs, language_id, quality, secrets, simhash
from pushboard.session import fresh_dir

#: The least confidence at which a document counts as undetermined and goes.
SURE = 0.5


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in the shared folder; Spark knows its size, so a small one is sent to every task."""
    folder = fresh_dir(spark, name)
    frame.write.parquet(folder)
    return spark.read.parquet(folder)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = jobs.quality_model(spark, sf_dir)
    return docs.where(quality.score("text", model) >= jobs.GOOD_SCORE) if model else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no known language; none if no language is known. Sources take the place of hosts."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    rows = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit("").alias("suffix"), F.col("source").alias("host"))
    found = language_id.identify(rows, "doc_id", model)
    rejected = found.where((F.col("language") == language_id.UNDETERMINED) & (F.col("confidence") >= SURE)).select("doc_id")
    return docs.join(written(spark, rejected, "other-languages"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates."""
    grouped = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.NEAR_BITS)
    copies = grouped.where("doc_id != component_id").select("doc_id")
    return docs.join(written(spark, copies, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark."""
    own = [f"_{name}" for name in docs.columns]  # so that none is taken for a column of the scan
    scanned = secrets.scan(docs.toDF(*own), "_text")
    limits = secrets.least_p_values(scanned)
    hidden = secrets.redact(F.col("_text"), secrets.all_spans(limits))
    return scanned.withColumn("_text", hidden).withColumn("_n_chars", F.length("_text").cast("bigint")).select(own).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the result of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs = written(spark, docs, f"stage-{number}")
    return docs
