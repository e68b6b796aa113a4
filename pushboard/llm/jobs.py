"""Ready-made jobs over the tables ``documents``, ``pages``, ``labels`` and ``embeddings`` of a folder.

Each takes ``(spark, folder)``, reads whole tables and returns a DataFrame.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushboard.llm import bpe, collocations, embedding_links, fingerprints, language_id, licenses, packing, quality, secrets, simhash, token_files, urls
from pushboard.llm.neighbours import with_next
from pushboard.session import checkpointed, fresh_dir, read_table, ship_package

#: Tokens in one training sequence, and the token that ends a document.
SEQUENCE_TOKENS, END_TOKEN = 1024, 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the decoded text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, "text", tokenizer_file("word_bpe_49k.json")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    ship_package(documents.sparkSession)
    ids = bpe.encode_packed("text", tokenizer_file("byte_bpe_50k.json"))
    end = F.lit(END_TOKEN.to_bytes(4, "little"))
    pieces = packing.cut_pieces(documents.select("doc_id", F.concat(ids, end).alias("tokens")), "tokens", SEQUENCE_TOKENS)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(narrow, ["doc_id", "piece"], SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return packed_pieces(read_table(spark, sf_dir, "documents"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in token files written of all texts, its length with the end id 0, and a checksum of its ids."""
    folder = fresh_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), folder, 0)
    found = token_files.read_token_files(spark, folder)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are.

    The edit replaces the second half of a text by the beginning of the next document.
    """
    ship_package(spark)
    documents = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = documents.withColumn("fingerprint", fingerprints.fingerprint("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(printed, "doc_id", ["text", "fingerprint"]).withColumn("edited", edited)
    return rows.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprints.fingerprint("edited").alias("edited_fingerprint"),
        "next_fingerprint",
    ).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


#: Scores from here on count as good.
GOOD_SCORE = 0.7


def held_out(doc_id: str = "doc_id"):
    """Whether a document is in the quarter whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel | None:
    """The quality classifier learned from the folder's documents and the labels that are not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return quality.train(read_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, and 1 where it counts as good."""
    model = quality_model(spark, sf_dir)
    documents = read_table(spark, sf_dir, "documents")
    scored = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


#: Words in a shingle, and bits in which the fingerprints of near duplicates may differ.
SHINGLE_WORDS, NEAR_BITS = 4, 4


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id of its group of near duplicates."""
    grouped = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, NEAR_BITS)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


#: Cosine from which two embeddings count as near duplicates.
NEAR_COSINE = 0.95


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of links, its component of near duplicates, and whether it is the one to keep."""
    linked = embedding_links.link_embeddings(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), NEAR_COSINE)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known kinds, a digest of their spans, and all spans."""
    scanned = checkpointed(secrets.scan(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text"))
    spans = secrets.all_spans(secrets.least_p_values(scanned))
    return scanned.select(
        "doc_id",
        *(secrets.count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph of a document that mentions a licence, with the licence's family."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(documents, licenses.train(documents))


#: Phrases reported for each language.
TOP_PHRASES = 2000


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's phrases of 2 to 5 words that hold together most, among those with 100 occurrences in all documents."""
    return collocations.find_collocations(read_table(spark, sf_dir, "documents"), "lang", "text", TOP_PHRASES)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's language, from its text, its markup and its address. The text model is learned from ``documents``."""
    model = language_id.train(read_table(spark, sf_dir, "documents"))
    site = urls.host(F.col("url"))
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        language_id.page_text(F.col("html")).alias("text"),
        language_id.declared_language(F.col("html")).alias("declared"),
        F.regexp_extract(site, "[^.]*$", 0).alias("suffix"),
        site.alias("host"),
    )
    return language_id.identify(pages, "page_id", model)
