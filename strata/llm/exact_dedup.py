"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and sorted by
the text's digest.  New documents are grouped by digest, the groups are
anti-joined to the index (a sort-merge join that reads the index without a shuffle),
and the groups not yet in it are appended.  Texts are equal when they are identical
after deleting white space.

Defined results: NULL text counts as empty, and all empty texts form one group.  Of equal
texts the row with the most code points in its original text stays, then the smallest
``doc_id`` (a NULL id only if the group has no other).  Rows repeated with the same id
and text all name that id; where rows are filtered, one of them stays.  Other columns
are carried along and never compared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.words import without_space
from strata.session import run_folder

INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, keep_chars BIGINT, group_size BIGINT"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space, as 32 bytes."""
    return F.unhex(F.sha2(without_space(text).cast("binary"), 256))


class DigestIndex:
    """Digest index stored at ``path``; created there if it does not exist yet.
    ``buckets`` should give each bucket a few hundred megabytes at the planned size and
    must stay the same for the life of an index."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        """The indexed texts, for joins that may have to split a hot digest."""
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self.path)

    def add(self, texts: DataFrame) -> None:
        """Append the groups of ``texts`` (``doc_id``, ``chars``, ``digest``) that the
        index does not hold yet.  Partial aggregation shrinks hot groups before the
        shuffle."""
        best = F.max(F.struct("chars", F.coalesce(-F.col("doc_id"), F.lit(-(2**63))).alias("order"), "doc_id"))
        groups = texts.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
        known = self.spark.table(self.table).select("digest")
        fresh = groups.join(known.hint("merge"), "digest", "left_anti")
        rows = fresh.select("digest", F.col("best.doc_id"), F.col("best.chars"), "group_size")
        rows.repartition(self.buckets, "digest").write.insertInto(self.table)


def _keys(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("chars"), text_digest(text).alias("digest"))


def group_report(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return, per document, the document kept for its
    text, the size of the group when it was first indexed, and whether it is kept."""
    keys = saved(_keys(docs), "text_digests")
    index.add(keys)
    stored = index.rows()
    return keys.join(stored.hint("merge"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the rows that stay, with all their columns."""
    index.add(saved(_keys(docs), "text_digests"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.char_length(text).cast("long").alias("chars"), text_digest(text).alias("digest"))
    stored = index.rows().withColumnRenamed("digest", "known")
    same = (F.col("digest") == F.col("known")) & (F.col("chars") == F.col("keep_chars")) & F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(stored, same, "left_semi").dropDuplicates(["digest"]).select("row.*")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a fresh folder under the cluster's shared folder."""
    return DigestIndex(spark, run_folder(spark, "llm/digest_index"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts and kept document of every document."""
    return group_report(spark.read.parquet(f"{source_dir}/documents.parquet"), new_index(spark))
