"""Feed text: what is no plain decimal number reads as missing, and names lose all white space around them."""

from __future__ import annotations

from overround.functions.parse import text_to_count, text_to_price, trimmed


def test_only_decimal_numbers_count(spark):
    texts = {" 2.0 ": (2, 2.0), "1.95": (1, 1.95), "+3": (3, 3.0), "2e0": (2, 2.0), "1": (1, None)}
    texts |= {t: (None, None) for t in ("2f", "1.95D", "0x1p3", "NaN", "Infinity", "-", "", " ", "1 2", None)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_to_count("t").alias("n"), text_to_price("t").alias("p"))
    assert {r.t: (r.n, r.p) for r in rows.collect()} == texts


def test_tabs_and_line_ends_are_trimmed_too(spark):
    rows = spark.createDataFrame([("\t A b\r\n",), (" \t",), (None,)], "t string")
    assert [r[0] for r in rows.select(trimmed("t")).collect()] == ["A b", "", None]
