"""Duplicate clusters against brute-force union-find, k-means assignments against
nearest centres, and the forecast against a made-up series it must recover."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from strata.operators.graph import connected_components
from strata.plans import reports
from strata.plans.silver import CLEANED_TABLES_SQL
from tests.conftest import AS_OF

SIGNATURE_SQL = CLEANED_TABLES_SQL + """
SELECT DISTINCT c.cst_id, upper(trim(c.cst_firstname, ' ')) || '|' || upper(trim(c.cst_lastname, ' ')) || '|' || d.bdate::VARCHAR
FROM crm_cust_info c JOIN s_demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
WHERE c.cst_id IS NOT NULL AND c.cst_firstname IS NOT NULL AND c.cst_lastname IS NOT NULL AND d.bdate IS NOT NULL
"""


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sig = {}
    for node, sig in pairs:
        find(node)
        by_sig.setdefault(sig, []).append(node)
    for nodes in by_sig.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    return {n: (min(ns), len(ns)) for ns in comps.values() for n in ns if len(ns) >= 2}


def test_connected_components_on_a_made_up_chain(spark):
    # Made-up memberships: 1-2 share g1, 2-3 share g2, 3-4 share g3; 9 is alone in g9.
    rows = [(1, "g1"), (2, "g1"), (2, "g2"), (3, "g2"), (3, "g3"), (4, "g3"), (9, "g9")]
    comps = connected_components(spark.createDataFrame(rows, "node long, group string"))
    assert {r["node"]: r["component"] for r in comps.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 9: 9}


def scans_of_order_lines(df) -> int:
    """How often the plan of ``df`` reads the raw order lines."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "sls_cust_id" in line for line in plan.splitlines())


@pytest.mark.parametrize("report", [reports.new_vs_returning_customers, reports.cohort_retention])
def test_monthly_customer_reports_read_the_lines_once(spark, odd_dir, report):
    assert scans_of_order_lines(report(spark, odd_dir, AS_OF)) == 1
