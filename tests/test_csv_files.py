import csv
import io
import random

import pytest

from loadgate.sources.csv_files import read_csv_rows
from tests import by_hand
from tests.builders import drop
from tests.helpers import assert_same_rows, settings


def random_csv(seed, line_terminator):
    rng = random.Random(seed)
    fragments = [
        "a",
        "é",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        " ",
        "\\",
        "N/A",
        "007",
        "long " * 30,
    ]
    buffer = io.StringIO()
    for _ in range(150):
        fields = [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.randrange(5))
        ]
        csv.writer(buffer, lineterminator=line_terminator).writerow(fields)
    return buffer.getvalue().encode()


FILES = {
    "unix.csv": random_csv(1, "\n"),
    "sub folder/100% + more.csv": b"\xef\xbb\xbf" + random_csv(2, "\r\n"),
    "stray quotes.csv": b'size,note\n5" pipe,"two\nlines"\n"a"b""c,d"\n3" nut,no line end',
}


@pytest.mark.parametrize(
    "block_bytes", ["128m", "701"], ids=["whole files", "many blocks"]
)
def test_records_match_sequential_reader(spark, tmp_path, block_bytes):
    input_dir = drop(tmp_path, FILES | {"other.CSV": b"a\n", "notes.txt": b"a\n"})
    expected = [
        (path, row_no, tuple(cells or [""]), None)
        for path, content in FILES.items()
        for row_no, cells in by_hand.parse_csv(content).items()
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = read_csv_rows(spark, input_dir).collect()
    assert_same_rows(
        [(r.source, r.row_no, tuple(r.cells), r.problem) for r in rows], expected
    )


@pytest.mark.parametrize("block_bytes", ["128m", "3"])
def test_reports_invalid_encoding_and_unclosed_quotes(spark, tmp_path, block_bytes):
    # The malformed files are synthetic test data.
    files = {
        "latin.csv": b"a\n\xe9\n",
        "cut.csv": b'a\n"never\nclosed\n',
        "good.csv": b"a\nb\n",
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        rows = read_csv_rows(spark, drop(tmp_path, files)).collect()
    assert {row.source for row in rows if row.problem} == {"latin.csv", "cut.csv"}
