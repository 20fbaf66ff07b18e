"""The landing line rule against a plain-Python statement of it, on random lines built
here: numbers with spaces or signs, out-of-range integers, impossible dates, long
text, extra or missing fields, blank lines and trailing carriage returns."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from strata.sources.landing import feed_fields, with_fields, with_reasons

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def expected_failure(feed: str, line: str):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split(",")
    specs = feed_fields(feed)
    if len(fields) != len(specs):
        return ("field_count", None)
    for i, (value, spec) in enumerate(zip(fields, specs), start=1):
        if value == "":
            continue
        if spec.kind in INT_RANGE:
            lo, hi = INT_RANGE[spec.kind]
            if not re.fullmatch(r"-?[0-9]+", value) or not lo <= int(value) <= hi:
                return ("bad_integer", i)
        elif spec.kind == "date":
            ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
            if ok:
                try:
                    dt.date(int(value[:4]), int(value[5:7]), int(value[8:]))
                except ValueError:
                    ok = None
            if not ok or value[:4] == "0000":
                return ("bad_date", i)
        elif len(value) > 50:
            return ("too_long", i)
    return (None, None)


def _random_field(rnd: random.Random, kind: str) -> str:
    pick = rnd.random()
    if pick < 0.1:
        return ""
    if kind in ("int", "bigint"):
        return rnd.choice(["12", "-7", " 5", "5 ", "+3", "1.5", "abc", "0042", str(2**31), str(2**63), "-0", str(rnd.randint(-999, 999))])
    if kind == "date":
        return rnd.choice(["2024-02-29", "2023-02-29", "2022-13-01", "2022-1-05", "2022-04-31", "20220101", "2022-04-30", " 2022-04-30"])
    return rnd.choice(["Ana", " padded ", "x" * 50, "y" * 51, '"quoted"', "né", "\ttab", "Ab "])


def _random_line(rnd: random.Random, feed: str) -> str:
    specs = feed_fields(feed)
    n = len(specs) + rnd.choice([0, 0, 0, 0, -1, 1])
    fields = [_random_field(rnd, specs[min(i, len(specs) - 1)].kind) for i in range(max(n, 1))]
    line = ",".join(fields)
    if rnd.random() < 0.05:
        line = ""
    return line + ("\r" if rnd.random() < 0.3 else "")


def test_line_rule_matches_plain_python(spark):
    rnd = random.Random(2024)
    feeds = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
    rows = [(feed, _random_line(rnd, feed)) for feed in feeds for _ in range(400)]
    df = spark.createDataFrame(rows, "feed string, line string")
    got = with_reasons(with_fields(df)).select("feed", "line", "reason", "field").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["reason"], r["field"]) == expected_failure(r["feed"], r["line"]), (r["feed"], r["line"])


def test_blank_csv_lines_are_bad_lines(spark, tmp_path):
    from strata.sources import csv_files

    # Made-up category files: one with two blank lines, one with more than a file may have.
    for name, blanks in (("few", 2), ("many", 12)):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "part.csv").write_text("ID,CAT,SUBCAT,MAINTENANCE\nA,x,y,Yes\n" + "\n \r\n" * (blanks // 2) + "B,x,y,No\n")
        lines = csv_files.read_csv_lines(spark, str(folder), "erp_px_cat_g1v2")
        assert lines.filter("reason = 'field_count'").count() == blanks
        assert csv_files.read_csv_feed(spark, str(folder), "erp_px_cat_g1v2").count() == (2 if blanks <= 10 else 0)
