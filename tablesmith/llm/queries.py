"""The corpus operators applied to a folder of tables, with production parameters.

Every function takes ``(spark, data_dir)`` and covers the whole of its table.
Tokenizer files are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import (collocations, language_id, main_text, mixing, nearest, packing, piece_bpe, private_data,
                            simhash, token_rollup, vector_dedup, warc)
from tablesmith.session import shared_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_folder(spark)  # operators write checkpoints there
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """The third of all documents that language profiles never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def with_language(documents: DataFrame, *keep: str | Column) -> DataFrame:
    """Predict the language of all ``documents`` with profiles learned from those not held out."""
    profiles = language_id.learn_profiles(documents.where(~F.coalesce(held_out(), F.lit(False))))
    return language_id.predict_language(documents, profiles, *keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is each document written in?"""
    return with_language(_table(spark, data_dir, "documents"), "doc_id", held_out().alias("held_out"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where do documents hold personal data, or terms that reveal it?"""
    return private_data.span_digest(private_data.find_personal_data(_table(spark, data_dir, "documents")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Into which training sequences do the documents go?"""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How does the SentencePiece model encode each document, and does decoding give it back?"""
    return piece_bpe.encoding_digests(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder and list the records read back."""
    folder = f"{shared_folder(spark)}/tablesmith/warc-{uuid.uuid4().hex}"
    warc.archive_pages(_table(spark, data_dir, "pages"), folder, "2025-01-01T00:00:00Z")
    page = lambda name: F.regexp_extract(name, "([0-9-]+)$", 1).try_cast("long")  # null for a page without an id
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five vectors are nearest to each fiftieth one?"""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near copies of each other?"""
    return vector_dedup.vector_near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.95)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each web page say, without what surrounds its article?"""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens does the corpus hold by source and language?"""
    counts = token_rollup.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    rollup = token_rollup.TokenRollup(spark, f"{shared_folder(spark)}/tablesmith/tokens-{uuid.uuid4().hex}")
    rollup.commit("documents", token_rollup.signed_changes(added=counts))
    return rollup.totals()


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which phrases are fixed expressions in each language of the corpus?"""
    return collocations.phrase_collocations(_table(spark, data_dir, "documents"), least=100, top=2000)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mixture of all sources?"""
    sized = mixing.with_sizes(_table(spark, data_dir, "documents")).checkpoint()
    targets = mixing.source_targets(sized).checkpoint()
    placed = mixing.place_documents(sized, targets)
    own = ["doc_id", "size", "source_size", "target"]
    # Documents with words have a place of their own, which tells repeated rows apart.
    taken = (mixing.mix_sources(placed, targets).select(*own, "source_no", "start", "words")
             .unionByName(placed.where(F.col("size") > 0).select(*own, "source_no", "start", F.lit(0).alias("words")))
             .groupBy(*own, "source_no", "start").agg(F.sum("words").alias("taken")).select(*own, "taken"))
    return taken.unionByName(placed.where(F.col("size") == 0).select(*own, F.lit(0).cast("long").alias("taken")))
