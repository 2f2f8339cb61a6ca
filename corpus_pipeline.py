"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads ``documents`` and ``labels`` of a folder. Each stage's
result is stored and read again by the next one:

1. toxicity: documents scored as toxic go
2. quality: documents scored as poor go
3. near_duplicates: of each group of near-duplicates the one with the smallest id stays
4. repeated_passages: passages of 50 words or more stay only in the first document that holds them
5. packing: what is left is tokenized and packed into sequences of 2048 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.bpe import tokenizer_file
from dealerlake.llm.common import delete_tables, read_table, store, stored_tables
from dealerlake.llm.near_duplicates import near_duplicate_groups
from dealerlake.llm.packing import pack_documents
from dealerlake.llm.quality import learn_quality, quality
from dealerlake.llm.repeated_passages import without_repeats
from dealerlake.llm.toxicity import learn_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is probably not toxic."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity(model)("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of probably good quality."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality(spark, model)("text") >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that share four fifths of their five-word shingles."""
    others = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``. Only the last one's result stays on disk."""
    docs, before = read_table(spark, folder, "documents"), []
    for name, stage in STAGES:
        with stored_tables() as tables:
            docs = store(stage(spark, docs, folder), f"corpus-{name}")
        delete_tables(spark, before + tables[:-1])
        before = tables[-1:]
    return docs
