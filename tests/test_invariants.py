"""The star does not depend on how its inputs are ordered or partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans.gold import build_star
from strata.plans.silver import clean_all
from strata.sources.tables import read_raw_tables
from tests.conftest import AS_OF


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_star_is_the_same_under_any_partitioning(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    shuffled = {name: df.repartition(11, F.rand(seed=3)) for name, df in raw.items()}
    single = {name: df.coalesce(1) for name, df in raw.items()}
    a = build_star(clean_all(shuffled, AS_OF), AS_OF)
    b = build_star(clean_all(single, AS_OF), AS_OF)
    for rel in ("dim_customer", "dim_product", "fact_sale"):
        assert _rows(getattr(a, rel)) == _rows(getattr(b, rel)), rel
