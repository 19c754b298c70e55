"""From raw documents to training tokens: rate, identify, deduplicate, mix and encode.

``STAGES`` names the steps. Each takes the documents that the one before it kept, and its result is
written before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomcart.llm.bpe import encode_documents
from bloomcart.llm.language import held_out, in_learnt_language
from bloomcart.llm.mixing import mix_documents
from bloomcart.llm.near_duplicates import near_duplicates
from bloomcart.llm.weak_labels import THRESHOLD, quality_scorer
from bloomcart.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier takes for good."""
    return docs.where(quality_scorer(docs)(F.col("text")) >= THRESHOLD)


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language is recognised; a stated language plays no part in that."""
    return in_learnt_language(docs, docs.where(~held_out()))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class. Rows of one id are one document."""
    others = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """150% of all words, with sources weighing 5, 2 and 1 in turn and none taken more than twice."""
    return mix_documents(docs, [5, 2, 1]).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) \
        .withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", documents_in_known_languages),
    ("near duplicates", one_of_each_class),
    ("source mix", mixed_documents),
    ("token encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``. Their results are written to the shared checkpoint
    folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
