"""The text operators applied to whole tables, with production parameters.

Each function takes a session and the folder that holds the tables, one Parquet
table each, and returns one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.llm import bpe, embedding_dedup, filter_audit, mixing, phrases, quality_classifier, quality_rules, sharding, simhash, substring_dedup, topk_search, toxicity, url_reputation
from enrollsight.llm.texts import free_name, utf8
from enrollsight.llm.url_reputation import UrlRule
from enrollsight.sources.tables import read_table

URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
#: Shares of a training mix: half of it articles.  Languages and sources within a domain follow their size.
MIX_WEIGHTS = {("note",): 3, ("article",): 5, ("book",): 2}


def word_tokenizer() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may see, a fifth of all ids; a missing id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_labels(spark: SparkSession, location: str, column: str) -> DataFrame:
    """``doc_id, label`` of the labelled documents that are not held out."""
    labels = read_table(spark, "labels", location)
    return labels.filter(~is_held_out(F.col("doc_id"))).select("doc_id", F.col(column).alias("label"))


def scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, "documents", location), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def documents_by_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Counts that describe every document's text, and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, "documents", location)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def toxicity_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is toxic, disguised words included."""
    docs = read_table(spark, "documents", location)
    model = toxicity.fit_toxicity(docs, training_labels(spark, location, "toxic"))
    return scored(docs, toxicity.toxicity_score(model), 0.5)


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text decoded from them."""
    return bpe.token_digests(bpe.encode_documents(read_table(spark, "documents", location), word_tokenizer()))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Place of every document in 40 shards, shuffled reproducibly.

    ``size`` is the text's bytes plus 16 for the row; a missing text has no bytes.
    """
    docs = read_table(spark, "documents", location)
    placed = sharding.shard_documents(docs, shards=40, into=(place := free_name(docs, "place")))
    text = utf8("text")
    return placed.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), f"{place}.shard", f"{place}.slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, "documents", location)
    model = quality_classifier.fit_quality(docs, training_labels(spark, location, "quality"))
    return scored(docs, quality_classifier.quality_score(model), 0.3)


def judged_pages(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on every page url, from fixed rules and from its host's labelled pages.

    ``labels`` are taken as those of the page with the same id; a page is bad if
    it was labelled toxic or of low quality.
    """
    bad = (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False)))
    labels = read_table(spark, "labels", location).select(F.col("doc_id").alias("page_id"), bad.alias("is_bad"))
    judged = url_reputation.judge_pages(read_table(spark, "pages", location), labels, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document an earlier one has in the same passage, and a digest of the others."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, "documents", location), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Documents of a training mix by domain, language and source, one row for each pass that takes one."""
    docs = read_table(spark, "documents", location)
    mixed = mixing.mix_documents(docs, mixing.document_tree(), weights=MIX_WEIGHTS, into=(mix := free_name(docs, "mix")))
    return mixed.select("doc_id", f"{mix}.*")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 best matches, by exact inner product, of every embedding whose id is divisible by 20."""
    vectors = topk_search.scaled_vectors(read_table(spark, "embeddings", location), "vec_id", "embedding")
    return topk_search.top_matches(vectors, F.col("id") % 20 == 0, k=20)


def audited_filters(spark: SparkSession, location: str) -> DataFrame:
    """What five document filters remove from each source, in every order, and each filter's fair share."""
    is_one = lambda c: F.coalesce(F.col(c) == 1, F.lit(False))
    labels = read_table(spark, "labels", location).select("doc_id", is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    return filter_audit.audit_orders(filter_audit.failed_filters(read_table(spark, "documents", location), labels, F.col("source")))


def frequent_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, "documents", location))


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """How many embeddings each one nearly equals, and the smallest id among those it is connected to."""
    found = embedding_dedup.near_duplicate_vectors(read_table(spark, "embeddings", location), "vec_id", "embedding", limit=0.9)
    return found.withColumnRenamed("id", "vec_id")
