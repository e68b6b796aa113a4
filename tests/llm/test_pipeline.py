"""The corpus pipeline's stages on small tables with odd rows."""

import os
import random
import re

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Further columns, named like those that the stages work with.
CLASHING = ["base", "runs", "_score", "print", "component_id", "language", "confidence", "tokens", "piece", "length"]


def _document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def test_empty_tables_pass_every_stage(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(workdir, "labels.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 0
