"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes it
as Parquet and reads it back as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_dedup import remove_repeated_passages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_dups import near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import judge_quality
from tessera.llm.queries import tokenizer_file
from tessera.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.join(judge_quality(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand elsewhere already; those of which nothing is left go."""
    rest = remove_repeated_passages(docs).where("n_removed_lines < n_lines or n_lines = 0")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies, by runs of five words."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in pieces, placed in sequences of 4,096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("mix sources", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's ``documents``; results lie in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{results}/{i}")
        docs = spark.read.parquet(f"{results}/{i}")
    return docs
