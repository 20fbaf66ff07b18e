"""Mix sources to target weights with capped water-filling.

Every source gets its weight's share of all words.  A source whose share is more than
``max_epochs`` times its own size is clamped there, and the excess is shared again among
the others by weight until no source is above its cap.  A source is then taken in whole
repetitions plus one fractional one: its documents are put in a seeded order and taken
until the remaining budget is used up, the last one up to the word that fills it.  So
each source's taken words equal its target, rounded.

Defined results: NULL text has size 0 and is taken 0 times; a NULL source is a source of
its own, ordered last; rows equal in id, source and text are interchangeable; an empty
table gives an empty result.  Other columns are carried along unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.words import SPACE_CLASS, word_count

MAX_EPOCHS = 3.0
WEIGHT_CYCLE = (1.0, 2.0, 3.0)
SEED = 42
#: The seeded order of a source is cut into ``2 ** SLICE_BITS`` slices.  Only the slice in
#: which the budget ends is sorted document by document.
SLICE_BITS = 12


def water_fill(sizes: dict, weights: dict, max_epochs: float = MAX_EPOCHS) -> dict:
    """Targets that share the sum of ``sizes`` by weight, none above ``max_epochs`` times
    its size.  With ``max_epochs`` of at least 1 and no weight of 0 the whole sum is placed."""
    targets: dict = {}
    open_keys, left = [k for k in sizes if weights[k] > 0], float(sum(sizes.values()))
    while open_keys:
        total = sum(weights[k] for k in open_keys)
        full = [k for k in open_keys if left * weights[k] / total > max_epochs * sizes[k]]
        if not full:
            targets.update({k: left * weights[k] / total for k in open_keys})
            break
        targets.update({k: max_epochs * sizes[k] for k in full})
        left -= sum(targets[k] for k in full)
        open_keys = [k for k in open_keys if k not in targets]
    return {k: targets.get(k, 0.0) for k in sizes}


def _keyed(docs: DataFrame, *more: Column) -> DataFrame:
    order = F.xxhash64(F.lit(SEED), "doc_id", "text")
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("order"), *more)


def _source_plan(docs: DataFrame, weights: dict | None, max_epochs: float) -> DataFrame:
    """One row per source: size, target, whole repetitions, the words left for the
    fractional one (``budget``), the slice where those end and the words before it."""
    rows = saved(_keyed(docs).select("source", "size", _slice().alias("slice")), "mix_sizes")
    by_slice = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    # A mix is configured per source, so one row per source fits the driver.
    sizes = {r["source"]: r["size"] for r in by_slice.groupBy("source").agg(F.sum("slice_size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i, s in enumerate(names)}
    targets = water_fill(sizes, weights, max_epochs)
    plan = []
    for s in names:
        whole = int(targets[s] // sizes[s]) if sizes[s] else 0
        plan.append((s, sizes[s], targets[s], whole, round(targets[s]) - whole * sizes[s]))
    sources = docs.sparkSession.createDataFrame(
        plan, "name string, source_size long, target double, whole long, budget long"
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    ends_here = (
        F.col("source").eqNullSafe(F.col("name"))
        & (F.col("before") <= F.col("budget"))
        & (F.col("budget") < F.col("before") + F.col("slice_size"))
    )
    return sources.join(starts, ends_here, "left").select(*sources.columns, F.col("slice").alias("edge"), "before")


def _slice() -> Column:
    return F.shiftright("order", 64 - SLICE_BITS)


def _taken(docs: DataFrame, weights: dict | None, max_epochs: float, *more: Column) -> DataFrame:
    """Columns of :func:`_keyed` and of the source plan, with ``extra``: the words taken of
    a document besides its whole repetitions."""
    plan = saved(_source_plan(docs, weights, max_epochs), "mix_plan")
    rows = _keyed(docs, *more).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    at_edge = _slice().eqNullSafe(F.col("edge"))
    # Before the edge slice everything is taken, after it nothing; a source without one has
    # a budget of all its words or is empty.
    clear = rows.filter(~at_edge).withColumn(
        "extra", F.when(F.coalesce(_slice() < F.col("edge"), F.col("budget") > 0), F.col("size")).otherwise(F.lit(0)).cast("long")
    )
    earlier = Window.partitionBy("source").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("budget") - F.col("before") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    edge = rows.filter(at_edge).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), room)).cast("long"))
    return clear.unionByName(edge)


def mix_plan(docs: DataFrame, weights: dict | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the
    mix takes from it, repeats counted.  Without ``weights`` the sources, ordered by code
    point, weigh 1, 2, 3 and so on in turn."""
    taken = (F.col("whole") * F.col("size") + F.col("extra")).alias("taken")
    return _taken(docs, weights, max_epochs).select("doc_id", "size", "source_size", "target", taken)


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, white space kept."""
    pieces = F.split(text, rf"(?<=[^\x20\x09-\x0D])(?={SPACE_CLASS})")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def mix_documents(docs: DataFrame, weights: dict | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a document once per repetition; the one
    at the end of its source's budget is cut after the last word taken."""
    rows = _taken(docs, weights, max_epochs, F.struct("*").alias("row"))
    text, extra = F.col("row.text"), F.col("extra")
    part = F.when(extra == F.col("size"), text).otherwise(first_words(text, extra))
    takes = F.concat(
        F.array_repeat(text, F.col("whole").cast("int")), F.when(extra > 0, F.array(part)).otherwise(F.array().cast("array<string>"))
    )
    mixed = rows.filter("size > 0").select("row", F.explode(takes).alias("taken_text"))
    fields = [F.col("taken_text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return mixed.select(*fields)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix_plan(spark.read.parquet(f"{source_dir}/documents.parquet"))
