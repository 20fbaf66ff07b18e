"""Lookup keys that match nothing but differ from an unmatched key of the other side by one character.

Each key is listed once as it is and once for every character left out.  Two keys one replacement apart share a form with
the same place left out; two keys one insertion apart share the longer one's form and the shorter key.  So near
misses are found by an equi-join of forms, and no key is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import match_key
from strata.plans.silver import CLEANED_TABLES_SQL, clean_demographics, clean_locations
from strata.session import resolve_as_of
from strata.sources.tables import read_raw

#: Places of forms that are compared with whole keys: the left side's key, or the right side's.
LEFT_WHOLE, RIGHT_WHOLE = -1, -2


def _forms(key: str, whole: int, shortened: int) -> Column:
    """Every (place, form) of a key."""
    text = F.col(key)
    place = lambda at, form: F.struct(F.lit(at).cast("int").alias("place"), form.alias("form"))
    without = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    same = F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("form")))
    shorter = F.transform(F.array_distinct(F.transform(places, without)), lambda form: place(shortened, form))
    return F.concat(F.array(place(whole, text)), same, shorter)


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of different keys (``left_key``, ``right_key``) that become equal by inserting, removing or replacing one character."""
    a = left.select("left_key", F.explode(_forms("left_key", LEFT_WHOLE, RIGHT_WHOLE)).alias("f"))
    b = right.select("right_key", F.explode(_forms("right_key", RIGHT_WHOLE, LEFT_WHOLE)).alias("f"))
    return a.join(b, "f").filter("left_key != right_key").select("left_key", "right_key").distinct()


def near_misses(numbers: DataFrame, customers: DataFrame) -> DataFrame:
    """(erp_number, customer_number, erp_rows) from ERP rows (``cid``) and customer rows (``cst_key``)."""
    erp = numbers.select(match_key("cid").alias("left_key")).filter("left_key IS NOT NULL").groupBy("left_key").agg(F.count(F.lit(1)).alias("erp_rows"))
    crm = customers.select(match_key("cst_key").alias("right_key")).filter("right_key IS NOT NULL").distinct()
    same = F.col("left_key") == F.col("right_key")
    unmatched = erp.join(crm, same, "left_anti")
    pairs = one_edit_pairs(unmatched, crm.join(erp, same, "left_anti"))
    return pairs.join(unmatched, "left_key").select(F.col("left_key").alias("erp_number"), F.col("right_key").alias("customer_number"), "erp_rows")


def lookup_key_near_misses(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Near misses of the two lookups that enrich customers: ERP demographics and ERP locations."""
    as_of = resolve_as_of(as_of)
    customers = read_raw(spark, source_dir, "crm_cust_info").filter("cst_id IS NOT NULL")
    lookups = {
        "demographics": clean_demographics(read_raw(spark, source_dir, "erp_cust_az12"), as_of),
        "location": clean_locations(read_raw(spark, source_dir, "erp_loc_a101"), as_of),
    }
    found = [near_misses(numbers, customers).select(F.lit(name).alias("lookup"), "*") for name, numbers in lookups.items()]
    return found[0].unionByName(found[1])


# Reference SQL (DuckDB dialect): every pair of unmatched keys is compared.
LOOKUP_KEY_NEAR_MISSES_SQL = CLEANED_TABLES_SQL + """,
erp AS (
  SELECT 'demographics' AS lookup, upper(rtrim(cid, ' ')) AS k, count(*) AS erp_rows FROM s_demo WHERE cid IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'location', upper(rtrim(cid, ' ')), count(*) FROM s_loc WHERE cid IS NOT NULL GROUP BY ALL
),
crm AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL),
lonely AS (SELECT lookup, crm.k FROM crm CROSS JOIN (SELECT DISTINCT lookup FROM erp) l WHERE NOT EXISTS (SELECT 1 FROM erp WHERE erp.lookup = l.lookup AND erp.k = crm.k))
SELECT erp.lookup, erp.k AS erp_number, lonely.k AS customer_number, erp_rows
FROM erp JOIN lonely ON lonely.lookup = erp.lookup AND abs(length(erp.k) - length(lonely.k)) <= 1 AND levenshtein(erp.k, lonely.k) = 1
WHERE erp.k NOT IN (SELECT k FROM crm)
"""
