"""The operators applied to whole tables of a folder: ``documents``, ``embeddings`` and ``pages``.

Every function takes the session and the folder that holds the tables as Parquet.
Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.article import extract_articles
from tessera.llm.language import identify_languages, learn_dictionaries
from tessera.llm.line_dedup import remove_repeated_passages
from tessera.llm.merge_pieces import encode_pieces
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dups import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import judge_quality
from tessera.llm.token_counts import count_section_tokens
from tessera.llm.token_files import read_token_files, with_starts, write_token_files
from tessera.llm.vector_search import nearest_vectors
from tessera.session import checkpoint_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, by runs of four words, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)


def token_ids_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files written from all texts, with their checksum."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    read = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(read, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's language, learned from two thirds of the documents; the others are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4,096 ids, with the checksum of their ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and perplexity, and whether it is kept."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of every document, adding up to those of the whole texts."""
    return count_section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand elsewhere in the corpus already."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every text's SentencePiece ids, and the digest of the text that they stand for."""
    found = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
