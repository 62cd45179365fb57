"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on, with the columns
of ``docs``; the last returns the encoded corpus. ``run`` writes each stage's result to the
shared work folder and reads it back for the next one, so a stage is computed once and a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import bpe, language, mixing, ngram_join, personal_data
from lethe.llm.jobs import DEFAULT_VOCABULARY
from lethe.session import new_run_dir

# A document has no main language if none has this share of its words.
LEAST_LANGUAGE_SHARE = 1 / 3


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a main language; fill in missing languages."""
    labelled = language.identify(docs, language.train(docs))
    labelled = labelled.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs, size=5, percent=80)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    clean = personal_data.redact(docs, personal_data.train(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix uses them: a row for each use."""
    return mixing.mixed_documents(docs, weights=(3, 1, 2), budget=1.5, repeats=2)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``(doc_id, source, lang, n_tokens, ids)``; ids are little-endian 32-bit integers."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return encoded.select("doc_id", "source", "lang", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", remove_personal_data),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
