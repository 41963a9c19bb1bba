"""From crawled documents to training sequences.

Each stage takes what the one before it kept, and is stored before the next
one begins:

1. quality rules drop documents that are too short, too repetitive or not prose;
2. near-duplicate search keeps one document of each group of copies;
3. passage search cuts long passages that an earlier document already has;
4. packing lays the tokens of all documents into sequences of 4096.

Null and empty texts fall to the first stage.  Columns beyond the standard ones
pass through until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.best_fit_packing import packed, pieces
from snaplake.llm.near_duplicates import keep_one
from snaplake.llm.quality_rules import keep_good
from snaplake.llm.repeated_passages import without_repeats
from snaplake.llm.tables import stored, table
from snaplake.llm.token_ids import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return keep_one(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has; those left empty go."""
    cut = without_repeats(docs)
    text = {"text": F.col("text")} | ({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})
    return cut.withColumns(text).where("trim(text) <> ''").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 4096."""
    return packed(stored(pieces(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True), "pieces"))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("best_fit_packing", training_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
