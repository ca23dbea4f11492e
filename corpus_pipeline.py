"""From raw documents to training tokens: rules, classifier, near duplicates, mixing, encoding.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it kept.
All but the last return rows with the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import mixing, ngram_join, quality_model, quality_rules, sentencepiece_scan, tables


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with too few words, much repetition, or text that compresses unlike prose."""
    return quality_rules.keep_good(docs)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled documents, scores as bad."""
    return quality_model.keep_good(docs, tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return sentencepiece_scan.encoded_documents(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, tables_dir)
