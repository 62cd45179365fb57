"""One ``(spark, root)`` job for each operator, over the tables in the folder ``root``.

Each returns one row per document, page or query vector, with keys, counts and digests rather
than the texts themselves; the operators' modules give the full outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import (bpe, html_text, language, language_model, mixing, ngram_join, personal_data,
                       phrases, vector_search, warc, web_filter)
from lethe.session import new_run_dir, work_dir

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Verdict, then host and start of the path.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    work_dir(spark)
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", *columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 5-word shingles agree to at least 80 %."""
    return ngram_join.near_duplicates(_documents(spark, root), size=5, percent=80)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, root, "lang").withColumn("held_out", language.held_out("doc_id", 4))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, with their places.

    The count of each kind and the digest are of the spans that the strict rules find, so they do
    not depend on the trained model; ``spans`` and ``n_found`` hold what the model adds, too.
    """
    docs = _documents(spark, root)
    found = personal_data.find(docs, personal_data.train(docs))

    def count(spans: str, kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count("certain", kind) for kind in personal_data.KINDS),
                        F.sha2(personal_data.listed("certain"), 256).alias("base_sha256"),
                        personal_data.listed("spans").alias("spans"), count("spans", "secret"),
                        F.size("spans").cast("long").alias("n_found"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract(spark.read.parquet(f"{root}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    return mixing.mix(_documents(spark, root, "source"), weights=(3, 1, 2), budget=1.5, repeats=2)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads, and list what these hold."""
    path = new_run_dir(spark, "archived_pages")
    warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    done = bpe.encode(_documents(spark, root), path)
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under models learned from six sevenths of them."""
    return language_model.score(_documents(spark, root), ~language.held_out("doc_id", 7))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth vector id."""
    work_dir(spark)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(vector_search.usable("embedding"))
    rows = rows.select("vec_id", vector_search.scaled("embedding").alias("vector"))
    return vector_search.top_k(rows, F.col("vec_id") % 50 == 0, k=5)


def page_verdicts(spark: SparkSession, root: str, rules=URL_RULES) -> DataFrame:
    """Which web pages to use: by written rules, else by the links between hosts."""
    judged = web_filter.judge(spark.read.parquet(f"{root}/pages.parquet"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among those that occur 100 times or more."""
    work_dir(spark)
    return phrases.collocations(spark.read.parquet(f"{root}/documents.parquet"), least=100, top=2000)
