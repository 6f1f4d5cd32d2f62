"""Prepare a training corpus: filter, deduplicate, mix and encode documents.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the step before it returned and ``sf_dir`` the folder with the
tables, and returns a DataFrame; all but the last return the columns of
``documents``.  :func:`run` applies them, writing each result as Parquet before
the next step reads it.

Documents without text or words take part in every step like any other, and so do
rows without an id.  Extra columns are kept, whatever their names.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.llm import bpe, mixing, queries, quality_classifier, simhash, substring_dedup
from enrollsight.llm.texts import free_name
from enrollsight.sources.tables import read_table
from enrollsight.sources.workspace import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more.  Equal texts score alike, so repeated rows stay or go together."""
    model = quality_classifier.fit_quality(docs, queries.training_labels(spark, sf_dir, "quality"))
    return docs.filter(quality_classifier.quality_score(model) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, and one row of it if it repeats.

    Documents without any word, missing texts included, are duplicates of one another.
    """
    return simhash.keep_first_of_group(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that one with a smaller id has; those with nothing left go.

    Texts without a repeated passage stay as they are, missing and empty ones too.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "n_chars"))
    found = substring_dedup.remove_repeated_passages(docs, window=13, carried=others)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("carried.text"))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return found.filter("n_removed = 0 OR n_removed < n_words").select(
        *[columns.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of domains, languages and sources by tempered weights; documents of small sources may come twice."""
    mix = free_name(docs, "mix")
    return mixing.mix_documents(docs, mixing.document_tree(), into=mix).drop(mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to; a missing text has no tokens."""
    return bpe.encode_documents(docs, queries.word_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, "documents", sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
