"""Exact reading of numbers, export lines and JSON bodies; all texts are made up."""
from pyspark.sql import functions as F

from wellhouse.functions import json as js
from wellhouse.functions.text import to_double, whole_number
from wellhouse.operators import declines


def test_numbers_round_once_and_only_decimals_are_read(spark):
    texts = ["100.4999999999", "100.5", "-2.5", "1e4", "12D", "NaN", "1,250", " 7 ", ".5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number("t"), to_double("t")).collect()
    assert [None if r[0] is None else int(r[0]) for r in rows[:4]] == [100, 101, -3, 10000]
    assert [r[1] for r in rows] == [100.4999999999, 100.5, -2.5, 10000.0, None, None, None, 7.0, 0.5, None]


def test_export_sections_that_return_continue_their_sequence(spark):
    entry = "  GAS       " + "100 X M/D".ljust(70) + "Q" * 9
    content = "\n".join(["123456789012", " PRODUCTION", entry, " OTHER", entry, " PRODUCTION", entry + "\r\r", "123456789013",
                         " PRODUCTION", entry])
    files = spark.createDataFrame([("f", content)], "file_name string, content string")
    lines = declines.export_lines(files)
    rows = declines.export_entries(lines).orderBy("LINE_NO").collect()
    assert [(r.API[-1], r.SECTION, r.SEQUENCE) for r in rows] == [
        ("2", "PRODUCTION", 1), ("2", "OTHER", 1), ("2", "PRODUCTION", 2), ("3", "PRODUCTION", 1)]
    assert lines.where("LINE_NO = 7").first().LINE == entry + "\r"


def test_a_body_is_one_whole_document(spark):
    bodies = {'{"a": 1}': "document", '\n\t{"a": 1} ': "document", "[1, 2]": "document", "5": "scalar", '{"a": 1}] junk': None,
              '{"a": 1} junk': None, '{"a": 1}, {"a": 2}': None, '{"a": 1': None, "": None, "{}": "document", None: None}
    frame = spark.createDataFrame([(b,) for b in bodies], "b string")
    ok, members = js.object_members(F.col("b"), {"a": "string"})
    rows = frame.select("b", js.value_kind(F.col("b")).alias("kind"), ok.alias("ok"), members["a"].alias("a")).collect()
    assert {r.b: r.kind for r in rows} == bodies
    assert {r.b for r in rows if r.ok} == {b for b, kind in bodies.items() if kind == "document" and "{" in b}
