"""Readers, writers and printing helpers."""

from __future__ import annotations

from visitlens.sources import tables


def test_text_csv_and_positional(spark, tmp_path):
    path = tmp_path / "paths.csv"
    # Invented export with a quoted name holding a comma.
    path.write_text('id,follower,follower_id\n1,"A,B",2\n3,,4\n5\n')
    csv_rows = [tuple(r) for r in tables.read_csv(spark, str(path)).collect()]
    assert csv_rows == [("1", "A,B", "2"), ("3", None, "4"), ("5", None, None)]
    pos = [tuple(r) for r in tables.read_delimited(spark, str(path), ["id", "follower", "follower_id"]).collect()]
    assert pos[1] == ("1", '"A', 'B"') and pos[2] == ("3", "", "4") and pos[3] == ("5", None, None)
    assert tables.first_line(spark, str(path)) == "id,follower,follower_id"
    assert [r.value for r in tables.read_lines(spark, str(path)).collect()][0] == "id,follower,follower_id"


def test_format_lines_keeps_nulls_in_place(spark, tmp_path):
    df = spark.createDataFrame([(None, 3, 1), ("00:01", 2, 2)], "time string, pv long, uv long")
    lines = tables.format_lines(df, ",", "time", "pv", "uv")
    back = tables.write_text_lines(lines, str(tmp_path / "out"))
    assert sorted(r.value for r in back.collect()) == [",3,1", "00:01,2,2"]


def test_sql_over_views(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "uid string")
    out = tables.sql(spark, "SELECT uid, count(*) AS n FROM clicks_view GROUP BY uid", clicks_view=df)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2), ("b", 1)]


def test_printing_helpers(spark, capsys, tmp_path):
    df = spark.createDataFrame([("a", 1)], "uid string, clicks long")
    tables.preview(df)
    tables.print_schema(df)
    printed = capsys.readouterr().out
    assert "uid" in printed and "clicks" in printed
