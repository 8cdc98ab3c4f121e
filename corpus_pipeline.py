"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it is written
as Parquet and read again as the next stage's documents. All stages but the last
return documents with their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import ngram_join, packing, personal_data, quality_classifier, quality_rules
from tidewater.llm.storage import Workspace, table
from tidewater.session import text_batches


def limit_batches(spark: SparkSession) -> None:
    """Keep the batches of documents in Python workers small.

    The limit stays set in the session, as a stage's result is computed after the stage returns.
    """
    for name, limit in text_batches(spark).settings.items():
        spark.conf.set(name, limit)


def quality_rule_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs, table(spark, tables_dir, "labels"))


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects.

    It learns from the raw documents, as the rules have already removed the junk
    that it has to tell from good text.
    """
    limit_batches(spark)
    ranking = quality_classifier.train(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return quality_classifier.keep_ranked_documents(docs, ranking)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    limit_batches(spark)
    return ngram_join.drop_near_duplicates(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    limit_batches(spark)
    clean = docs.withColumn("text", personal_data.redacted(F.col("text"), personal_data.train_spans(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    limit_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", quality_rule_stage),
    ("quality classifier", quality_classifier_stage),
    ("near duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    work = Workspace(spark, "corpus_pipeline")
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.stage(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
