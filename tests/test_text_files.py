import os

import pytest

from fareline.operators.replay import order_violations
from fareline.sinks import appends
from fareline.sources.text_files import read_numbered_lines


def write_files(folder, files):
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for line in lines))


@pytest.fixture
def pieces(spark):
    """Sets the size of the pieces in which files are read."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("size", [97, 4096, 1 << 27])
def test_lines_are_numbered_as_they_stand(spark, scratch, pieces, size):
    files = {"a b+c%20.csv": [f"line {i}" * (i % 5) for i in range(700)], "deep/é.csv": ["x\r", "", "y\rz", "", ""], "deep/empty.csv": []}
    write_files(scratch, files)
    pieces(size)
    got = sorted(tuple(r) for r in read_numbered_lines(spark, scratch).collect())
    assert got == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def lines_by_file(rows):
    files = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        files.setdefault(r.file_name, []).append(r.line)
    return files


def test_unfinished_and_repeated_appends_add_nothing(spark, scratch):
    write = lambda append, n: spark.range(n).write.parquet(append.folder(scratch, "rows"))
    broken = appends.begin(spark, scratch, "monday")
    write(broken, 5)
    assert appends.read_part(spark, scratch, "rows", "id long").count() == 0
    again = appends.begin(spark, scratch, "monday")
    write(again, 3)
    appends.commit(spark, scratch, again)
    assert appends.begin(spark, scratch, "monday") is None
    assert appends.begin(spark, scratch, "tuesday").append_no == 1
    assert [tuple(r) for r in appends.read_part(spark, scratch, "rows", "id long").orderBy("id").collect()] == [(0, 0), (1, 0), (2, 0)]
