"""End-to-end tests from raw TSV files to published reports, including interrupted runs."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantbook import open_tables
from grantbook.analytics.queries import technology_leaders
from grantbook.cleaning.files import CleanCsvStore
from grantbook.cli import main
from grantbook.plans import figures
from grantbook.plans.clean import ensure_warehouse, clean_raw_folder
from grantbook.plans.journal import ResumableStepRunner
from grantbook.plans.load import load_clean_tables
from grantbook.plans.publish import ReportFolder
from grantbook.plans.queries import location_lookup, relationship_lookup
from grantbook.plans.refresh import refresh
from grantbook.plans.samples import check_sample, export_sample
from grantbook.reporting.sql_script import run_sql, split_script, standard_queries
from grantbook.schemas import CORE_TABLES
from grantbook.sources.files import InputError
from grantbook.sources.warehouse import Warehouse
from tests.example import CLEAN_EXAMPLE, EXAMPLE
from tests.support import (
    assert_same_rows,
    expected_rows,
    frame,
    collect_rows,
    write_raw_tsv,
)

EXPECTED_REPORTS = {
    "top_inventors.csv": "name,patents\nAna Ruiz,3\nBo,1\nAna Ruiz,1\n,1\n",
    "top_companies.csv": 'name,patents\n"Acme, Inc.",2\nBeta KK,1\n',
    "country_trends.csv": "country,patents\nJP,2\nUS,2\n",
    "yearly_trends.csv": "year,patents_granted\n2015,1\n2016,3\n2026,1\n",
}


def pipeline_dirs(root):
    return [str(root / name) for name in ("raw", "clean", "tables", "reports")]


def assert_example_outputs(spark, root):
    tables = open_tables(spark, str(root / "tables"))
    for table in CORE_TABLES:
        assert_same_rows(tables[table], CLEAN_EXAMPLE[table])
    assert {
        name: (root / "reports" / name).read_text() for name in EXPECTED_REPORTS
    } == EXPECTED_REPORTS


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Refresh the example data, overwriting the outputs of a previous run on different data."""
    root = tmp_path_factory.mktemp("refresh")
    write_raw_tsv(
        root / "raw", **{**EXAMPLE, "raw_patents": [(None, "plant", "2019-01-01")]}
    )
    earlier_counts = refresh(
        spark, *pipeline_dirs(root), optional_tables=["classifications"]
    )
    Warehouse(spark, str(root / "tables")).register_in_catalog("refreshed")
    assert not (root / "clean" / "clean_abstracts.csv").exists()
    write_raw_tsv(root / "raw", **EXAMPLE)
    counts = refresh(spark, *pipeline_dirs(root), optional_tables=["abstracts"])
    views = {table.name for table in spark.catalog.listTables() if table.isTemporary}
    return SimpleNamespace(
        root=root, counts=counts, earlier_counts=earlier_counts, views=views
    )


def test_refresh_overwrites_previous_outputs(spark, refreshed):
    assert_example_outputs(spark, refreshed.root)
    abstracts = open_tables(spark, str(refreshed.root / "tables"))["abstracts"]
    assert_same_rows(abstracts, CLEAN_EXAMPLE["abstracts"])


def test_stale_optional_table_is_treated_as_missing(spark, refreshed):
    _, clean_dir, tables_dir, _ = pipeline_dirs(refreshed.root)
    with pytest.raises(InputError, match="classifications is not stored"):
        technology_leaders(spark, tables_dir)
    with pytest.raises(InputError, match="left over"):
        load_clean_tables(
            spark, clean_dir, tables_dir, optional_tables=["classifications"]
        )
    assert "abstracts" in refreshed.views and "classifications" not in refreshed.views
    Warehouse(spark, tables_dir).register_in_catalog("refreshed")
    assert spark.catalog.tableExists("refreshed.abstracts")
    assert not spark.catalog.tableExists("refreshed.classifications")


def test_loaded_tables_support_lookups_without_rewrites(spark, refreshed, capsys):
    tables_dir = refreshed.root / "tables"
    df = relationship_lookup(spark, str(tables_dir), {"company": "c2"})
    assert all(
        path.startswith((tables_dir / "link_lookup").as_uri())
        for path in df.inputFiles()
    )
    mtimes_before = {file: file.stat().st_mtime_ns for file in tables_dir.rglob("*")}
    assert_same_rows(
        df, [("company", "100", "i1", "c2"), ("company", "100", "i2", "c2")]
    )
    main(["lookup", "--tables", str(tables_dir), "inventor", "i3"])
    assert "D200" in capsys.readouterr().out
    japan_df = location_lookup(spark, str(tables_dir), "L2").drop("location_id", "name")
    assert_same_rows(
        japan_df, [("100", "i2", "c1"), ("100", "i2", "c2"), ("D200", "i1", None)]
    )
    assert location_lookup(spark, str(tables_dir), "nowhere").isEmpty()
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in tables_dir.rglob("*")
    }
    for file in (tables_dir / "inventors").glob("part-*"):
        location_ids = [
            value or "" for value in pq.read_table(file)["location_id"].to_pylist()
        ]
        assert location_ids == sorted(location_ids)


def test_column_profiles_and_refresh_metrics(spark, refreshed):
    _, clean_dir, tables_dir, reports_dir = pipeline_dirs(refreshed.root)
    cleaned = collect_rows(figures.profile_clean_files(CleanCsvStore(spark, clean_dir)))
    stored = collect_rows(figures.profile_stored_tables(Warehouse(spark, tables_dir)))
    assert len(cleaned) == len(stored) == 20
    assert {
        ("inventors", "name", 6, 1, 3, 35),
        ("patents", "year", 5, 0, 3, 20),
    } <= set(cleaned)
    assert ("relationships", "company_id", 3, 9, 4, "c1", "c2") in stored
    metrics_df = figures.compute_refresh_metrics(
        Warehouse(spark, tables_dir), ReportFolder(spark, reports_dir)
    )
    metrics = {(section, item): value for section, item, value in metrics_df.collect()}
    assert len(metrics) == 6 + 3 + 4 + 2 + 2 + 3
    assert (
        metrics["table", "relationships"] == 9
        and metrics["summary", "total_inventors"] == 4
    )
    assert metrics["top_inventors", "1"] == metrics["yearly_trends", "2016"] == 3


def test_refresh_reports_row_counts_per_stage(refreshed):
    assert refreshed.counts["patents"] == {"read": 7, "kept": 5, "stored": 5}
    assert refreshed.counts["applications"] == {"read": 7, "kept": 3, "stored": 3}
    assert refreshed.counts["relationships"] == {"kept": 9, "stored": 9}
    assert refreshed.earlier_counts["inventors"] == {"read": 8, "kept": 0, "stored": 0}


def test_summary_is_single_json_object_with_ordered_fields(refreshed):
    summary = json.loads(
        (refreshed.root / "reports" / "summary_report.json").read_text()
    )
    assert list(summary.items())[:3] == [
        ("total_patents", 5),
        ("total_inventors", 4),
        ("total_companies", 2),
    ]
    assert list(summary)[3:] == ["top_inventors", "top_companies", "top_countries"]
    assert summary["top_inventors"][-1] == {"rank": 4, "name": None, "patents": 1}
    assert summary["top_countries"][0] == {"rank": 1, "country": "JP", "patents": 2}


def test_interrupted_refresh_resumes_without_raw_files(spark, tmp_path):
    def interrupt(step):
        if step in ("load_locations", "load_companies"):
            raise KeyboardInterrupt

    def get_clean_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in (tmp_path / "clean").glob("clean_*/*")
        }

    write_raw_tsv(tmp_path / "raw", **EXAMPLE)
    with pytest.raises(KeyboardInterrupt):
        refresh(spark, *pipeline_dirs(tmp_path), on_step=interrupt)
    assert not (tmp_path / "reports").exists()
    # Deliberately corrupt a completed table so that it also has to be reloaded.
    next((tmp_path / "tables" / "relationships").glob("part-*")).write_bytes(b"PAR1")
    for file in (tmp_path / "raw").iterdir():
        file.unlink()

    mtimes_before, steps = get_clean_file_mtimes(), []
    refresh(spark, *pipeline_dirs(tmp_path), on_step=steps.append)
    assert sorted(steps) == ["load_companies", "load_locations", "load_relationships"]
    assert get_clean_file_mtimes() == mtimes_before
    assert_example_outputs(spark, tmp_path)


def test_resumes_only_unfinished_run_with_same_inputs(spark, tmp_path):
    def make_runner(settings="same", **inputs):
        return ResumableStepRunner(spark, str(tmp_path), settings, inputs)

    assert not make_runner(patents="first").resumed
    assert make_runner(patents="first").resumed
    assert not make_runner(patents="second").resumed
    assert not make_runner("other", patents="second").resumed
    make_runner("other", patents="second").finish()
    assert not make_runner("other", patents="second").resumed


def test_invalid_input_fails_before_writing_output(spark, tmp_path):
    raw_dir = write_raw_tsv(tmp_path / "raw", **EXAMPLE)
    (tmp_path / "raw" / "g_application.tsv").write_text("patent_id\tfiled\n")
    with pytest.raises(InputError, match="g_application.tsv lacks .* filing_date"):
        clean_raw_folder(spark, raw_dir, str(tmp_path / "clean"))
    # The quoted field is deliberately unterminated.
    malformed_tsv = 'patent_id\tfiling_date\n"0\t2012\n' + "1\t2012\n" * 999
    (tmp_path / "raw" / "g_application.tsv").write_text(malformed_tsv)
    with pytest.raises(
        InputError, match="g_application.tsv ends inside a quoted field"
    ):
        clean_raw_folder(spark, raw_dir, str(tmp_path / "clean"))
    (tmp_path / "raw" / "g_application.tsv").unlink()
    with pytest.raises(InputError, match="g_application.tsv .*does not exist"):
        clean_raw_folder(spark, raw_dir, str(tmp_path / "clean"))
    pq.write_table(
        pa.table({"patent_id": ["100"]}), tmp_path / "raw" / "raw_applications.parquet"
    )
    with pytest.raises(InputError, match="parquet lacks .* line_no, filing_date"):
        clean_raw_folder(spark, raw_dir, str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_cleaning_handles_mixed_line_endings_and_blank_records(spark, tmp_path):
    raw_dir = write_raw_tsv(tmp_path / "raw")
    text = 'location_id\tcity\tdisambig_country\nL1\t"New\nYork"\tUS\r\n\t\t\r\n \t\t\n'
    (tmp_path / "raw" / "g_location_disambiguated.tsv").write_text(text, newline="")
    counts = clean_raw_folder(spark, raw_dir, str(tmp_path / "clean"))
    assert counts["locations"] == {"read": 3, "kept": 1}
    assert collect_rows(
        CleanCsvStore(spark, str(tmp_path / "clean")).read("locations")
    ) == [("L1", "US")]


def test_clean_store_reads_plain_files_and_rejects_partial_writes(spark, tmp_path):
    store = CleanCsvStore(spark, str(tmp_path))
    header = "year,patent_id,patent_type,patent_date,patent_title"
    (tmp_path / "clean_patents.csv").write_text(
        f'{header}\n2020,007,,2020-01-07,"a,\nb"\n'
    )
    assert collect_rows(store.read("patents")) == [
        ("007", None, "2020-01-07", "a,\nb", 2020)
    ]
    (tmp_path / "clean_locations.csv").mkdir()
    with pytest.raises(InputError, match="half written"):
        store.read("locations")


def test_standard_sql_queries_return_full_results(spark, awkward_dir):
    warehouse = ensure_warehouse(spark, awkward_dir, CORE_TABLES)
    results = run_sql(spark, warehouse.path, standard_queries())
    assert len(results) == 7
    for name, result in results.items():
        assert_same_rows(result, expected_rows(awkward_dir, name))


def test_parameterized_sql_runs_in_new_session(spark, refreshed):
    script = "SELECT filing_date FROM applications WHERE patent_id = :id"
    results = run_sql(
        spark.newSession(), str(refreshed.root / "tables"), script, {"id": "100"}
    )
    assert collect_rows(results["statement_1"]) == [("2013-05-05",)]


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    first = "-- name: odd\nSELECT 'a;\\'b', `c;d` /* ; */"
    second = "-- it's; fine\nSELECT 2"
    assert split_script(f"{first};\n{second};\n-- the end") == {
        "odd": first,
        "statement_2": second,
    }


def test_sample_has_requested_size_and_unmatched_rows_are_detected(spark, tmp_path):
    schema = "a STRING, b INT"
    source = frame(
        spark, [("x\ny", None)] * 2 + [(str(n), n) for n in range(30)], schema
    )
    sample = export_sample(source, str(tmp_path / "sample.csv"), size=12)
    assert collect_rows(check_sample(sample, source)) == [(32, 12, 0)]
    invalid_sample = frame(
        spark, [("x\ny", None)] * 3 + [("1", 1), ("other", 1)], schema
    )
    assert collect_rows(check_sample(invalid_sample, source)) == [(32, 5, 2)]


def test_command_line(spark, refreshed, tmp_path, capsys):
    raw, (_, clean, tables, reports) = str(refreshed.root / "raw"), pipeline_dirs(
        tmp_path
    )
    main(["clean", "--raw", raw, "--clean", clean, "--min-grant-year", "2016"])
    main(["load", "--clean", clean, "--tables", tables])
    main(["report", "--tables", tables, "--reports", reports])
    stdout = capsys.readouterr().out
    assert stdout.split()[:2] == ["Patents", "4"]
    assert "Acme, Inc." in stdout

    main(["sql", "--tables", tables, "--execute", "SELECT max(year) FROM patents"])
    assert "2026" in capsys.readouterr().out
    main(
        [
            "query",
            "top_inventors",
            "--data",
            tables,
            "--set",
            "n=1",
            "--out",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "top_inventors"))
    assert collect_rows(output_df) == [(1, "i1", "Ana Ruiz", 2)]
    query_args = ["query", "yearly_grants", "--min-grant-year", "2020"]
    main([*query_args, "--data", raw, "--out", str(tmp_path)])
    assert collect_rows(spark.read.parquet(str(tmp_path / "yearly_grants"))) == [
        (2026, 1)
    ]
    assert open_tables(spark, tables).options.min_grant_year == 2016
    with pytest.raises(SystemExit, match="were cleaned with"):
        main([*query_args, "--data", tables])
    main(["list"])
    assert "Granted patents per year." in capsys.readouterr().out
