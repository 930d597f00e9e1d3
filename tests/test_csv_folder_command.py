"""The command that profiles a plain folder of CSV files, and its parser."""

from __future__ import annotations

from shardprofile.__main__ import main, print_result
from shardprofile.sources.csv_text import scan_lines

# Made-up lines: quotes inside a field, text after a closing quote, only spaces, an empty line.
LINES = ["name,age,salary", 'x"y,z"w,3,4', '"abc"d,1,2', "   ", "", '"a ""b"", c",5,6.5', "last"]
ROWS = [('x"y,z"w', "3", "4"), ('"abc"d', "1", "2"), ("   ", None, None), ('a "b", c', "5", "6.5"), ("last", None, None)]


def test_command_prints_summaries_time_and_count(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("Name,age,salary\nAda,30,1000\nBo,40,2000.5\n")
    (tmp_path / "b.csv").write_text("Name,age,salary\nCy,,3000\n")
    (tmp_path / "empty.csv").write_text("Name,age,salary\n")
    main(["profile-csv-folder", str(tmp_path)])
    out = capsys.readouterr().out
    assert "Concatenated: Ada, Bo, Cy | Unique Count: 3 | Total Count: 3" in out
    assert "Sum: 6000.50 | Avg: 2000.17 | Min: 1000.00 | Max: 3000.00 | Count: 3" in out
    assert "Elapsed: " in out and "Records: 3" in out


def test_every_report_is_printed(spark, capsys):
    print_result(spark.range(45).selectExpr("id", "'report' report"), 20)
    assert capsys.readouterr().out.count("report\n") == 45
