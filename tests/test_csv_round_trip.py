"""CSV lines written by Python's csv module read back field for field.

Fields are random text with commas, quotes, spaces and tabs; an empty
field reads back as null.
"""

from __future__ import annotations

import csv
import io
import random

from shardprofile.plans import csv_jobs
from shardprofile.sources import csv_text

ALPHABET = ['a', 'b', 'Z', ' ', ',', '"', "'", '\t', 'é', '-', '1', '.']


def random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def test_round_trip_of_written_lines(spark):
    rng = random.Random(3)
    records = [[random_field(rng) for _ in range(rng.randint(1, 5))] for _ in range(2000)]
    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="", quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(fields)
        lines.append(buf.getvalue())
    rows = [(1, 1, "a,b,c")] + [(1, i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string")
    parsed = df.select("line_no", csv_text.split_fields(csv_text.strip_cr(df["line"])).alias("f"))
    got = {r.line_no: list(r.f) for r in parsed.collect() if r.line_no > 1}
    for i, fields in enumerate(records):
        if len(fields) == 1 and fields[0] == "":
            continue
        want = [f if f != "" else None for f in fields]
        assert got[i + 2] == want, (lines[i], got[i + 2], want)


def test_odd_quotes_and_blank_lines_read_alike_from_files_and_captured_lines(spark, tmp_path):
    lines = ["name,age,salary", 'x"y,z"w,3,4', '"abc"d,1,2', "   ", "last,5,6", "", '"open,7,8']
    captured = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines, 1)], "file_id long, line_no long, line string")
    folder = tmp_path / "dataset_id=9" / "file_id=1"
    folder.mkdir(parents=True)
    (folder / "part.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = csv_jobs.folder_rows(spark, str(tmp_path)).orderBy("__seq").select("name", "age", "salary").collect()
    assert rows == csv_text.scan_lines(captured).orderBy("line_no").select("name", "age", "salary").collect()
    assert len(rows) == 5


def test_files_with_other_headers_are_refused(spark, tmp_path):
    headers = {1: '\ufeff"Name",AGE,salary\r', 2: "name, age,salary", 3: "age,name,salary", 4: "name,age,salary,city", 5: "name,age,salary"}
    for file_id, header in headers.items():
        folder = tmp_path / "dataset_id=9" / f"file_id={file_id}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(f"{header}\na,{file_id},2\n", encoding="utf-8")
    rows = csv_jobs.folder_rows(spark, str(tmp_path), check_headers=True).collect()
    assert sorted(r["age"] for r in rows) == ["1", "5"]
    assert sorted(r["file_id"] for r in csv_jobs.folder_refused_files(spark, str(tmp_path)).collect()) == [2, 3, 4]
