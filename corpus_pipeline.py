"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, source folder) and returns a DataFrame.  ``run`` writes each
stage's result to the cluster's shared folder and gives it to the next one, so a lost executor never
costs more than the stage at hand.

Documents without text, or with too few words, go in the first stage; a repeated row is an exact copy; a NULL source is a source
of its own.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.llm.exact_dedup import drop_exact_copies, new_index
from strata.llm.packing import default_tokenizer, pack_documents
from strata.llm.quality_rules import keep_good_documents
from strata.llm.shingle_join import drop_near_copies
from strata.llm.source_mix import mix_documents
from strata.llm.storage import saved


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs, new_index(spark))


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of texts that share at least 80 % of their five-word sequences."""
    return drop_near_copies(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sources repeated or cut to their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; returns the last stage's result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, source_dir), f"stage_{name}")
    return STAGES[-1][1](spark, docs, source_dir)
