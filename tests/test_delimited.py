"""Test reading and writing delimited text. The malformed inputs are synthetic test data."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from grantbook.sources.delimited import read_columns, read_csv, write_csv
from grantbook.sources.files import InputError
from grantbook.sources.single_file import write_csv_file
from tests.support import assert_same_rows, frame, collect_rows, settings

FIELD_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    "\t",
    "\n",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "a",
    "#",
    "𝑘",
    "'",
    "\0",
]

parametrize_line_endings = pytest.mark.parametrize(
    "ending", ["\n", "\r\n"], ids=["LF", "CRLF"]
)


def generate_fuzz_rows(n_rows):
    rng = random.Random(n_rows)

    def generate_field():
        return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(5))) or None

    return [(generate_field(), str(i), generate_field()) for i in range(n_rows)]


def write_tsv(path, rows, encoding="utf-8", **dialect):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, delimiter="\t", **dialect).writerows([("a", "b", "c"), *rows])


def read_in_file_order(spark, path, columns=("a", "b", "c")):
    df = read_columns(spark, str(path), columns, order_column="order")
    return collect_rows(df.orderBy("order").drop("order"))


@pytest.mark.parametrize("separator", [",", "\t"])
def test_written_files_are_standard_csv_and_round_trip(spark, tmp_path, separator):
    rows = [*generate_fuzz_rows(2000), (None, None, None)]
    schema = "a STRING, b STRING, c STRING"
    write_csv(frame(spark, rows, schema), str(tmp_path), separator)

    records = []
    for part_file in tmp_path.glob("part-*"):
        with open(part_file, newline="", encoding="utf-8") as file:
            records += list(csv.reader(file, delimiter=separator))[1:]
    assert_same_rows([[field or None for field in record] for record in records], rows)
    assert_same_rows(
        read_columns(spark, str(tmp_path), ["a", "b", "c"], separator), rows
    )
    if separator == ",":
        assert_same_rows(read_csv(spark, str(tmp_path), schema), rows)


def test_gzip_output_is_split_into_files_and_preserves_row_order(spark, tmp_path):
    rows = [*generate_fuzz_rows(500), *((None, str(i), None) for i in range(250_000))]
    single_partition_df = frame(spark, rows, "a STRING, b STRING, c STRING").coalesce(1)
    write_csv(single_partition_df, str(tmp_path), "\t", compress=True)
    assert len(list(tmp_path.glob("part-*.gz"))) == 2
    assert read_in_file_order(spark, tmp_path) == rows


@pytest.mark.parametrize(
    ("quoting", "ending"),
    [(csv.QUOTE_ALL, "\n"), (csv.QUOTE_MINIMAL, "\n"), (csv.QUOTE_ALL, "\r\n")],
)
def test_preserves_records_and_order_across_input_splits(
    spark, tmp_path, quoting, ending
):
    rows = [
        *generate_fuzz_rows(400),
        ("many\n" * 500, "spans whole splits", None),
        *generate_fuzz_rows(50),
    ]
    write_tsv(
        tmp_path / "in.tsv", rows, "utf-8-sig", quoting=quoting, lineterminator=ending
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_in_file_order(spark, tmp_path / "in.tsv") == rows


def test_file_without_multiline_fields_is_split_without_copying(spark, tmp_path):
    rows = [
        row for row in generate_fuzz_rows(900) if "\n" not in "".join(filter(None, row))
    ]
    write_tsv(
        tmp_path / "in.tsv",
        rows,
        "utf-8-sig",
        quoting=csv.QUOTE_ALL,
        lineterminator="\n",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_in_file_order(spark, tmp_path / "in.tsv") == rows
        df = read_columns(spark, f"{tmp_path}/in.tsv", ["a"])
        assert df.select(spark_partition_id()).distinct().count() > 4
        assert df.inputFiles() == [(tmp_path / "in.tsv").as_uri()]


@parametrize_line_endings
def test_resolves_columns_by_name_in_ragged_records(spark, tmp_path, ending):
    text = 'c\textra\ta\n1\t2\t3\n\n4\n5\t6\t5" disk\tsurplus'
    (tmp_path / "in.tsv").write_text(text, newline=ending)
    rows = read_in_file_order(spark, tmp_path / "in.tsv", ["a", "c"])
    assert rows == [("3", "1"), (None, "4"), ('5" disk', "5")]


@parametrize_line_endings
def test_reads_directory_in_file_name_order(spark, tmp_path, ending):
    shards = {"1.tsv": [("x", "1", None)], "2.tsv": [], "3.tsv": [("y", "2", "z")] * 50}
    for name, rows in shards.items():
        write_tsv(tmp_path / name, rows, lineterminator=ending)
    assert read_in_file_order(spark, tmp_path) == shards["1.tsv"] + shards["3.tsv"]


@parametrize_line_endings
def test_rejects_shards_with_mismatched_headers(spark, tmp_path, ending):
    (tmp_path / "1.tsv").write_text("a\tb\tc\n1\t2\t3\n", newline=ending)
    (tmp_path / "2.tsv").write_text("b\ta\tc\n2\t1\t3\n", newline=ending)
    with pytest.raises(InputError, match="different headers"):
        read_in_file_order(spark, tmp_path)


def test_errors_identify_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="in.tsv does not exist"):
        read_columns(spark, f"{tmp_path}/in.tsv", ["a"])
    (tmp_path / "in.tsv").write_text("a\tB\n")
    with pytest.raises(InputError, match="lacks the required columns b, c"):
        read_columns(spark, f"{tmp_path}/in.tsv", ["a", "b", "c"])


@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ('1\t"cut off\n2\t3\t4\n', "ends inside a quoted field"),
        ('1\t"stray\n2\t"x"\t3\n4\t"two\nlines"\t5\n', "Broken quoting"),
        ('1\t"closed" too early\t3\n', "Broken quoting"),
        ('1\t"open\t3\n' + "4\t5\t6\n" * 999, "ends inside a quoted field"),
    ],
    ids=["cut off", "stray", "closed early", "open in the first of many"],
)
def test_malformed_quoting_raises_instead_of_dropping_records(
    spark, tmp_path, records, complaint
):
    (tmp_path / "in.tsv").write_text("a\tb\tc\n" + records)
    with pytest.raises(InputError, match=complaint):
        read_columns(spark, f"{tmp_path}/in.tsv", ["a"])


@pytest.mark.parametrize("block_bytes", ["16", "128m"])
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'a\tb\tc\n1\t"x\ny"\tUS\r\n2\tz\tUS\r\n',
            [("1", "x\ny", "US"), ("2", "z", "US")],
        ),
        (
            "a\tb\tc\n\t\t\n \t\t\n1\t2\t3\n",
            [(None,) * 3, (" ", None, None), ("1", "2", "3")],
        ),
        ("\r\n" * 9 + '"a"\tb\tc\na\tb\tc\n""\n', [("a", "b", "c"), (None,) * 3]),
    ],
    ids=["mixed line ends", "blank fields", "a record like the header"],
)
def test_parsed_rows_are_independent_of_partition_size(
    spark, tmp_path, block_bytes, text, expected
):
    (tmp_path / "in.tsv").write_text(text, newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert read_in_file_order(spark, tmp_path / "in.tsv") == expected


def test_write_csv_file_sorts_rows_and_overwrites_longer_file(spark, tmp_path):
    output_path = tmp_path / "report.csv"
    schema = "name STRING, place INT"
    write_csv_file(
        frame(spark, [("b, c", 2), ("a", 1)], schema),
        str(output_path),
        order_by="place",
    )
    assert output_path.read_text() == 'name,place\na,1\n"b, c",2\n'
    write_csv_file(frame(spark, [], schema), str(output_path))
    assert output_path.read_text() == "name,place\n"
