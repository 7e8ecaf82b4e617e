"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet and
read back as the next stage's ``docs``. Rows without a ``doc_id`` are kept by the
stages that filter, as no decision can name them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import queries
from tablesmith.llm.language_id import UNKNOWN
from tablesmith.llm.packing import pack_documents
from tablesmith.llm.private_data import sanitise
from tablesmith.llm.simhash import near_duplicates
from tablesmith.session import shared_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and set ``lang`` to the language found; where there is nothing to learn from, it stays."""
    # Under names of their own, columns can't clash with those of the prediction.
    held = {name: f"held_{at}" for at, name in enumerate(docs.columns)}
    found = queries.with_language(docs, *[docs[name].alias(own) for name, own in held.items()])
    told = F.col("lang_pred") != UNKNOWN
    lang = F.when(told, F.col("lang_pred")).otherwise(F.col(held["lang"]))
    return (found.where(told | F.col(held["text"]).rlike(r"\p{L}"))
            .select(*[(lang if name == "lang" else F.col(own)).alias(name) for name, own in held.items()]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, once for each text under that id."""
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that give it away, in every text."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the tokenized texts into sequences of 2048 tokens, with the token ids of every piece."""
    return pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = f"{shared_folder(spark)}/tablesmith/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
