"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before kept.  All but the last
return documents with their columns; the last returns the place of every
document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partsmart.llm.jaccard import keep_first_similar
from partsmart.llm.lines import drop_repeated_lines
from partsmart.llm.packing import pack_documents
from partsmart.llm.quality import keep_good
from partsmart.llm.store import stored, table
from partsmart.llm.toxicity import drop_toxic
from partsmart.llm.vocabularies import vocabulary_path


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop abusive documents, by a grammar learned from the folder's labels."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def remove_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document says already; drop documents that lose all their text so."""
    left = drop_repeated_lines(docs)
    return left.where("n_dropped_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(*docs.columns)


def remove_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_similar(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_similar),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
