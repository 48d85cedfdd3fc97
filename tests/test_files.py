"""Report files round-trip: commas, quotes, line breaks, nulls and empty reports."""

import glob
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from shopworks.sources.files import read_csv_report, read_json_lines, write_csv_report, write_json_lines

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("amount", T.DecimalType(20, 2))])
# Made-up report rows for the test.
ROWS = [(1, 'a, "quoted"\nname', Decimal("1.50")), (2, None, None), (3, "Ète 😀", Decimal("0.00")), (4, "", Decimal("2")),
        (5, "  outer blanks ", Decimal("3.00"))]


def test_csv_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "report.csv")
    write_csv_report(spark.createDataFrame(ROWS, SCHEMA), path, ["id"])
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read()
    assert text.startswith("id,name,amount\n")
    assert '"a, ""quoted""\nname",1.50' in text
    assert "\n2,,\n" in text
    back = sorted(read_csv_report(spark, path, SCHEMA).collect())
    assert [tuple(r) for r in back] == sorted(ROWS, key=lambda r: r[0])


def test_empty_csv_has_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "empty.csv")
    write_csv_report(spark.createDataFrame([], SCHEMA), path, ["id"])
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1 and open(parts[0]).read().strip() == "id,name,amount"


def test_json_lines_keep_nulls_and_text(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "report.json")
    write_json_lines(spark.createDataFrame(ROWS, SCHEMA), path, ["id"])
    parts = glob.glob(os.path.join(path, "part-*.json"))
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    objs = [json.loads(x) for x in lines]
    assert all(set(o) == {"id", "name", "amount"} for o in objs)
    assert objs[1] == {"id": 2, "name": None, "amount": None}
    assert "Ète 😀" in lines[2]
    assert sorted(tuple(r) for r in read_json_lines(spark, path, SCHEMA).collect()) == sorted(ROWS, key=lambda r: r[0])
