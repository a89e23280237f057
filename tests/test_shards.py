"""Test parsing and validation of input shards. The malformed files are synthetic."""

from grantbook.sources import shards
from tests.support import assert_same_rows, frame

HEADER = "patent_id\tpatent_type\tpatent_date\tpatent_title"


def make_files_df(spark, *texts):
    rows = [(file_id, f"{file_id}.tsv", text) for file_id, text in enumerate(texts)]
    return frame(spark, rows, "file_id BIGINT, file_name STRING, file_text STRING")


def test_scan_files_follows_quoting_rules(spark):
    files = make_files_df(
        spark,
        f'\ufeff\r\n{HEADER}\r\n1\t"NA"\t\t"a\t""b""\r\nc"\r\n\r\n'
        '2\t5" disk\t\\\tx\ry\tsurplus\n""\n3',
        "patent_title\tpatent_id\tpatent_date\tpatent_id\tpatent_type\n t \t4\td\tsecond\tu\r",
    )
    assert_same_rows(
        shards.scan_files(files),
        [
            (0, 1, "1", None, None, 'a\t"b"\r\nc'),
            (0, 2, "2", '5" disk', "\\", "x\ry"),
            (0, 3, None, None, None, None),
            (0, 4, "3", None, None, None),
            (1, 1, "4", "u\r", "d", " t "),
        ],
    )


def test_validate_files_assigns_first_matching_status(spark, tmp_path):
    missing_columns_tsv = "patent_date\tPatent_id\tpatent_title\n1"
    cases = {
        f"{HEADER}\n1\t2\t3\t4\n1\n1\t2\t3\t4\t5": ("ok", None, 3, 2),
        HEADER: ("ok", None, 0, 0),
        f'{HEADER}\n1\t2\t3\t4\n1\t"cut off': ("bad_quoting", None, None, None),
        f'{HEADER}\n"a"b\t2\t3\t4\n': ("bad_quoting", None, None, None),
        f'{HEADER}\n"a"\r': ("bad_quoting", None, None, None),
        '"other': ("bad_quoting", None, None, None),
        "": ("empty", None, None, None),
        "\ufeff\n\r\n": ("empty", None, None, None),
        missing_columns_tsv: ("missing_column", "patent_id,patent_type", None, None),
    }
    files = make_files_df(spark, *cases)
    expected = [(file_id, *outcome) for file_id, outcome in enumerate(cases.values())]
    assert_same_rows(shards.validate_files(files), expected)
    assert shards.scan_files(files).count() == 3

    shards.quarantine_refused_files(files, str(tmp_path))
    rejected = [
        (text, outcome[0]) for text, outcome in cases.items() if outcome[0] != "ok"
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("file_text", "status"), rejected
    )


def test_large_files_and_long_fields_are_not_truncated(spark):
    title = 'say "when"\n' * 100_000
    escaped = title.replace('"', '""')
    files = make_files_df(
        spark, f'{HEADER}\n1\t2\t3\t"{escaped}"\n' + "1\t2\t3\t4\n" * 100_000
    )
    records = shards.scan_files(files)
    assert records.count() == 100_001
    assert records.where("record_no = 1").first().patent_title == title
