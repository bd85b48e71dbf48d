"""From raw documents to packed training sequences, as a list of stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.common import read_corpus, written
from demandcast.llm.decontaminate import drop_contaminated
from demandcast.llm.exact_dedup import drop_exact_copies
from demandcast.llm.packing import pack_documents
from demandcast.llm.simhash_dedup import drop_near_copies
from demandcast.llm.tokens import tokenizer_path
from demandcast.llm.toxicity import drop_toxic, learn_lexicon
from demandcast.session import new_run_folder


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labelled ones doesn't reject."""
    return drop_toxic(docs, learn_lexicon(docs, read_corpus(spark, tables_dir, "labels")))


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send ``documents`` of ``tables_dir`` through all stages."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
