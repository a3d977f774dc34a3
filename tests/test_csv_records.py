"""Tests for splitting a CSV file across tasks, using synthetic records with parser edge cases."""

import csv as plain_csv
import random

import pytest

from stopwise.sources import csv
from tests.support import assert_rows_equal

HEADER = ["id", "remark", 'a "quoted",\nname']
EDGE_CASE_FIELDS = [
    "plain",
    " padded ",
    "a,b",
    '"',
    '""',
    '"\n"',
    'say "hi"',
    "back\\",
    '\\"',
    "#hash",
    "\n",
    "\n\n\n",
    "\r",
    "a\r\nb",
    "7,looks like,a record\n8,and so,does this\n",
    "x\nid,remark,name\ny",
    "😀é\n漢字" * 9,
    "long\n" * 120,
    "\ufeffmark",
    "nul\x00",
    "\uffff",
    "a\uffff,\nb",
    "\u2028",
    "\ttab\t",
    '","',
    "NA",
    "",
]


def write(path, rows, line_ending="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        plain_csv.writer(file, lineterminator=line_ending).writerows([HEADER, *rows])
    return [
        [None if value in ("", "NA") else value for value in row] for row in rows if row
    ]


def make_edge_case_rows(seed):
    shuffled_fields = random.Random(seed).sample(
        EDGE_CASE_FIELDS, len(EDGE_CASE_FIELDS)
    )
    return [[i, *pair] for i, pair in enumerate(zip(EDGE_CASE_FIELDS, shuffled_fields))]


@pytest.mark.parametrize(
    ("bytes_per_task", "ending"), [(19, "\n"), (211, "\r\n"), (None, "\n")]
)
def test_rows_are_independent_of_split_boundaries(
    spark, tmp_path, bytes_per_task, ending
):
    expected = write(tmp_path / "one.csv", make_edge_case_rows(0), ending)
    actual_df = csv.read_csv(
        spark, f"{tmp_path}/one.csv", bytes_per_task=bytes_per_task
    )
    assert actual_df.dtypes == list(zip(HEADER, ["bigint", "string", "string"]))
    assert_rows_equal(actual_df, expected)


def test_directory_read_handles_header_and_quoting_per_file(spark, tmp_path):
    expected = write(tmp_path / "a.csv", [[], *make_edge_case_rows(1), []]) + write(
        tmp_path / "b.csv", []
    )
    expected += write(tmp_path / "c.csv", make_edge_case_rows(2)[:9] * 2, "\r\n")
    assert_rows_equal(csv.read_csv(spark, str(tmp_path), bytes_per_task=400), expected)


def test_parallel_read_of_large_file_matches_single_task_read(spark, tmp_path):
    write(
        tmp_path / "large.csv",
        [[i, f'line "{i}"\n' * (i % 5) + "end", i / 4] for i in range(30_000)],
    )
    parallel_df = csv.read_csv(spark, f"{tmp_path}/large.csv")
    assert sum("/pieces/" in path for path in parallel_df.inputFiles()) >= 2
    assert_rows_equal(
        parallel_df, csv.read_export(spark, f"{tmp_path}/large.csv").collect()
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('a,b\n1,"open\n2,x\n', "never closed"),
        ('a,b\n1,5" pipe\n2,7" pipe\n', "outside quotes"),
        ("a,b\r1,2\r3,4\r", "outside quotes"),
    ],
)
def test_malformed_quoting_raises_instead_of_dropping_rows(
    spark, tmp_path, content, complaint
):
    (tmp_path / "broken.csv").write_bytes(content.encode())
    with pytest.raises(Exception, match=complaint):
        csv.read_csv(spark, f"{tmp_path}/broken.csv")
