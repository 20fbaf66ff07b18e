"""Find the words of documents that stand in a benchmark, by a prefix-filtered join of word sequences.

A window is ``WINDOW_WORDS`` consecutive words of an item, or all words of a shorter item.  It occurs in a
document only if each of its shingles (``SHINGLE_WORDS`` words in a row) does, so one of them is enough to look it up:

1. Documents are read once for the shingles that the benchmark has at all, and where they stand.
2. Those are counted over the corpus.  A window with a shingle that no document holds is out; any other is looked up by
   its rarest shingle, which gives few places where it may start.
3. A place must leave room for the window, and the document's words there must equal the window's.

All steps are built-in functions.  Shingles are joined by hash, and step 3 compares the words themselves, so hashes
never decide a result.

Defined results: NULL text has no words; an item without words has no window.  Rows repeated with one item id are one
item; a NULL item id counts as an empty one.  Rows that share a document id are each compared on their own.  Empty tables
give no hits.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.operators.joins import lookup_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows looked up without shuffling the documents' shingles: about 20 MB.
BROADCAST_WINDOWS = 200_000
#: Lists of items sent to every task.
BROADCAST_ITEMS = 10_000

CAPITALS = "".join(map(chr, range(65, 91)))
#: ASCII characters that are no part of a word, once capitals are lower-cased.
BETWEEN_WORDS = "".join(chr(c) for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))


def plain_words(text: Column) -> Column:
    """Array of the runs of letters, digits and non-ASCII characters of ``text``, with A-Z in lower case."""
    spaced = F.translate(F.coalesce(text, F.lit("")), CAPITALS + BETWEEN_WORDS, CAPITALS.lower() + " " * len(BETWEEN_WORDS))
    return F.array_remove(F.split(spaced, " "), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window): the distinct windows of each item, as arrays of words."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), plain_words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, WINDOW_WORDS))
    return items.filter(F.size("words") > 0).select("item_id", F.explode(windows).alias("window")).distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """(window, shingle, place) for every shingle of each window; a shorter window is one shingle."""
    last = F.greatest(F.size("window") - SHINGLE_WORDS, F.lit(0))
    pieces = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("window", i + 1, SHINGLE_WORDS))
    listed = windows.select("window", F.posexplode(pieces).alias("place", "words"))
    return listed.select("window", _shingle([F.get("words", F.lit(k)) for k in range(SHINGLE_WORDS)]).alias("shingle"), "place")


def _shingle(words: list[Column]) -> Column:
    """Hash of up to ``SHINGLE_WORDS`` words; missing ones at the end are NULL."""
    return F.xxhash64(*words)


def shingle_places(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(doc_id, at, shingle) for every run of words of the given ``sizes`` in each document."""
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    shifted = [F.slice("words", F.lit(k + 1), F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(max(sizes))]
    runs = words.select("doc_id", *shifted).select("doc_id", F.posexplode(F.arrays_zip(*[f"w{k}" for k in range(max(sizes))])).alias("at", "run"))
    hashes = [_shingle([F.col(f"run.w{k}") for k in range(size)]) for size in sizes]
    return runs.select("doc_id", "at", hashes[0].alias("shingle") if len(hashes) == 1 else F.explode(F.array_distinct(F.array(*hashes))).alias("shingle"))


def window_candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, window): places where a window may start, found by its rarest shingle."""
    shingles = saved(window_shingles(windows.select("window").distinct()), "benchmark_shingles")
    sizes = [r[0] for r in shingles.select(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    known = shingles.select(F.col("shingle").alias("known")).distinct()
    places = shingle_places(docs, sorted(sizes, reverse=True) or [SHINGLE_WORDS])
    found = saved(lookup_join(places, known, F.col("shingle"), F.col("known"), "left_semi", right_rows=known.count()), "shingle_places")

    counts = found.groupBy(F.col("shingle").alias("known")).agg(F.count(F.lit(1)).alias("n"))
    ranked = shingles.join(counts, F.col("shingle") == F.col("known"), "left").groupBy("window").agg(
        F.min(F.struct("n", "shingle", "place")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("absent")
    )
    keys = ranked.filter("absent = 0").select("window", F.col("rarest.shingle").alias("key"), F.col("rarest.place").alias("place"))
    keys = saved(keys, "window_keys")
    hits = lookup_join(found, keys, F.col("shingle"), F.col("key"), "inner", right_rows=keys.count(), max_broadcast_rows=BROADCAST_WINDOWS)
    return hits.filter("at >= place").select("doc_id", (F.col("at") - F.col("place")).alias("start"), "window")


def covered_words(spans: Column) -> Column:
    """Number of words covered by ``spans``, sorted structs (start, window)."""
    first = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("covered"))

    def extend(done: Column, span: Column) -> Column:
        end = span["start"] + F.size(span["window"])
        new = F.greatest(end - F.greatest(span["start"], done["reach"]), F.lit(0))
        return F.struct(F.greatest(done["reach"], end).alias("reach"), (done["covered"] + new).alias("covered"))

    return F.aggregate(spans, first, extend, lambda done: done["covered"])


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: (doc_id, n_words, n_hit, items): its words, those inside an occurrence of a window, and the sorted ids of
    the items with such windows."""
    windows = saved(item_windows(benchmark), "item_windows")
    listed = window_candidates(docs, windows).groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set(F.struct("start", "window")).alias("places"))
    listed = saved(listed, "window_places")

    read = docs.select("doc_id", "text").join(listed, F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
    read = read.select("doc_id", plain_words(F.col("text")).alias("words"), "places")
    fits = F.filter("places", lambda p: F.slice("words", p["start"] + 1, F.size(p["window"])) == p["window"])
    spans = F.array_sort(F.coalesce(fits, F.array().cast("array<struct<start:int,window:array<string>>>")))
    checked = read.select("doc_id", F.size("words").cast("long").alias("n_words"), spans.alias("spans"))
    checked = checked.select(
        "doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"), F.array_distinct(F.col("spans.window")).alias("windows")
    )
    # Documents that hold the same windows share their items.
    held = F.array_join(F.transform("windows", lambda w: F.array_join(w, " ")), "\n")
    checked = saved(checked.withColumn("hit_id", F.when(F.col("n_hit") > 0, F.sha2(held, 256))), "checked_documents")
    hit, clean = checked.filter("hit_id IS NOT NULL"), checked.filter("hit_id IS NULL")
    seen = hit.select("hit_id", F.explode("windows").alias("seen")).distinct()
    items = seen.join(windows, F.col("seen") == F.col("window")).groupBy(F.col("hit_id").alias("of_hit")).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    items = saved(items, "hit_items")
    named = lookup_join(hit, items, F.col("hit_id"), F.col("of_hit"), "inner", right_rows=items.count(), max_broadcast_rows=BROADCAST_ITEMS, spread_by=["doc_id"])
    columns = ["doc_id", "n_words", "n_hit", "items"]
    return named.select(*columns).unionByName(clean.withColumn("items", F.array().cast("array<string>")).select(*columns))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs, benchmark = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    marked = mark_benchmark_words(docs, benchmark)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
