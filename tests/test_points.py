"""Points from text: the number grammar, reasons for refusal, and the round trip."""

import re

import pytest

from tessera.plans import points
from tessera.sources.text import parse_points, point_line, read_points

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
LINES = {
    "DataPoint(DenseVector(1, -2.5, 9.5E-4),1.0)": None,
    " \tDataPoint(DenseVector(-0.0),-1)\r\n": None,
    "DataPoint(DenseVector(1e5, 4.9E-324, 0.1),-1.0e+0)": None,
    "": "empty line", " \t ": "empty line",
    "DataPoint(DenseVector(1, 2": "not a point",
    "DataPoint(DenseVector(1, 2),1.0) x": "not a point",
    "datapoint(DenseVector(1),1.0)": "not a point",
    "DataPoint(DenseVector(1,2),1.0)": "a value is not a number",
    "DataPoint(DenseVector(1, NaN),1.0)": "a value is not a number",
    "DataPoint(DenseVector(1, 2d),1.0)": "a value is not a number",
    "DataPoint(DenseVector(.5),1.0)": "a value is not a number",
    "DataPoint(DenseVector(),1.0)": "a value is not a number",
    "DataPoint(DenseVector(1), 1.0)": "the label is not a number",
    "DataPoint(DenseVector(1),+1.0)": "the label is not a number",
    "DataPoint(DenseVector(1e999),1.0)": "a number is out of range",
}


def test_reasons(spark):
    rows = parse_points(spark.createDataFrame([(x,) for x in LINES] + [(None,)], "value string")).collect()
    assert {r.value: r.reason for r in rows} == {**LINES, None: "empty line"}
    assert all((r.label is None) == (r.features is None) == (r.reason is not None) for r in rows)


def test_round_trip_keeps_every_bit(spark, tmp_path):
    values = [0.0, -0.0, 5e-324, 1.7976931348623157e308, 0.1 + 0.2, 1e-5, 1e7, 123456789.125]
    table = spark.createDataFrame([(v, [v, -v]) for v in values], "label double, features array<double>")
    table.select(point_line()).write.text(str(tmp_path / "points"))
    again = read_points(spark, str(tmp_path / "points"), "text")
    points.check_same_points(table, again)
    assert sorted(map(repr, (r.label for r in again.collect()))) == sorted(map(repr, values))
    with pytest.raises(RuntimeError, match="differ"):
        points.check_same_points(table, again.selectExpr("abs(label) AS label", "features"))


def test_ingest(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/point_dump.parquet").collect()
    want = {}
    for r in raw:
        found = re.fullmatch(rf"DataPoint\(DenseVector\(({NUMBER}(?:, {NUMBER})*)\),({NUMBER})\)", r.line.strip(" \t\r\n"))
        if found:
            want[r.line_no] = (float(found[2]), [float(v) for v in found[1].split(", ")])
    assert want
    assert {r.point_id: (r.label, r.features) for r in points.labeled_points_text_ingest(spark, odd_dir).collect()} == want
