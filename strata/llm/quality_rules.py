"""Document quality rules: a threshold table compiled into one Spark projection.

Each rule names a measure of the text (length, symbols, stop words, repeated lines
and phrases) and the range it must lie in.  :func:`quality_columns` turns the table
into built-in column expressions that are evaluated together in a single pass over
the text, without user functions.

Stop words are known for ``STOP_WORD_LANGUAGES`` only, so documents whose ``lang`` names another
language are not judged by them.  Documents without a ``lang`` are.

Defined results: NULL and empty texts have no words and fail the length rule; equal
rows get equal results; columns other than ``doc_id``, ``text`` and ``lang`` are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import without_space, words_of

SYMBOLS = "#*$%&|<>"

STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "the of and to in that is was for with as on be at by this are it from or an "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des et en un une du que est pour qui dans ce il sur pas au "
    "el los las y del se por con una su para es al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure``, a count or a ratio ``a / b`` of two counts of ``COUNTS``, must be at
    least ``low`` and at most ``high`` (``None``: no bound).  With ``by_language`` the rule
    holds for every text in a language without stop words."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    by_language: bool = False


RULES = (
    Rule("enough_words", "n_words", low=50),
    Rule("few_repeated_phrases", "n_repeat_words / n_words", high=0.5),
    Rule("word_length", "word_chars / n_words", low=2, high=15),
    Rule("few_symbols", "n_symbols / n_words", high=0.3),
    Rule("stop_word_share", "n_stop_words / n_words", low=0.02, by_language=True),
    Rule("few_repeated_lines", "n_dup_lines / n_lines", high=0.5),
)
BASE_RULES = ("enough_words", "few_repeated_phrases")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def repeated_phrase_words(words: Column, width: int = 3) -> Column:
    """Number of words that lie in a ``width``-word window found at least twice.

    Windows are hashed and sorted together with their position in one ``long`` each
    (as many low bits as the position needs), so equal windows become neighbours.
    """
    last = F.size(words) - width
    bits = F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int")

    def packed(i: Column) -> Column:
        key = F.xxhash64(*[F.get(words, i + k) for k in range(width)])
        return F.call_function("shiftleft", F.call_function("shiftright", key, bits), bits).bitwiseOR(i.cast("long"))

    ordered = F.sort_array(F.transform(F.sequence(F.lit(0), last), packed))

    def pick_repeated(windows: Column) -> Column:
        def same(v: Column, j: Column) -> Column:
            other = F.get(windows, j)
            return F.coalesce(F.call_function("shiftright", v.bitwiseXOR(other), bits) == 0, F.lit(False))

        return F.filter(windows, lambda v, j: same(v, j - 1) | same(v, j + 1))

    def covered(found: Column) -> Column:
        position = lambda v: v.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda v: F.array(*[position(v) + k for k in range(width)])))))

    # A one-element transform names the sorted array once, so it is not computed per window.
    counted = F.transform(F.array(ordered), lambda windows: covered(pick_repeated(windows)))
    return F.when(last < 0, 0).otherwise(F.get(counted, F.lit(0))).cast("long")


def _language(docs: DataFrame) -> Column:
    """First part of the language tag, in lower case; NULL where there is none."""
    return F.lower(F.split("lang", "[-_]")[0]) if "lang" in docs.columns else F.lit(None).cast("string")


def text_counts(texts: DataFrame) -> DataFrame:
    """Columns ``row`` and ``counts`` for an input of columns ``row``, ``text`` and ``language``;
    ``counts`` is a struct of the counts named in ``COUNTS`` and of ``no_stop_words``, true for
    languages without a list of them."""
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = texts.select("row", "language", body.alias("body"), words_of(body).alias("words"), lines.alias("lines"))
    words = F.col("words")
    counts = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(without_space(F.col("body"))).cast("long").alias("word_chars"),
        (F.char_length("body") - F.char_length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_phrase_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(~F.col("language").isin(*STOP_WORD_LANGUAGES), F.lit(False)).alias("no_stop_words"),
    )
    return split.select("row", counts.alias("counts"))


def _measure(rule: Rule) -> Column:
    """The rule's count, or its ratio of two counts (NULL where the divisor is 0)."""
    top, _, bottom = rule.measure.partition(" / ")
    value = F.col(f"counts.{top}")
    return F.try_divide(value, F.col(f"counts.{bottom}")) if bottom else value


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds; a measure that does not exist fails its rule."""
    out = F.lit(True)
    for rule in rules:
        spared = F.col("counts.no_stop_words") if rule.by_language else F.lit(False)
        if rule.low is not None:
            out = out & (spared | (_measure(rule) >= rule.low))
        if rule.high is not None:
            out = out & (spared | (_measure(rule) <= rule.high))
    return F.coalesce(out, F.lit(False))


def score_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: its counts, whether it fails a base rule (length or repeated
    phrases), and whether it passes every rule."""
    base = verdict(tuple(r for r in rules if r.name in BASE_RULES))
    return text_counts(docs.select(F.col("doc_id").alias("row"), "text", _language(docs).alias("language"))).select(
        F.col("row").alias("doc_id"),
        *[F.col(f"counts.{c}") for c in COUNTS[:5]],
        (~base).alias("base_failed"),
        verdict(rules).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns."""
    whole = docs.select(F.struct("*").alias("row"), "text", _language(docs).alias("language"))
    # A filter on the counts alone would be moved below them, with all their expressions
    # copied into every comparison.  One that also reads a row number stays above.
    counted = text_counts(whole).withColumn("place", F.monotonically_increasing_id())
    return counted.filter(verdict(rules) & (F.col("place") >= 0)).select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
