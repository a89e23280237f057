"""Check shuffle volume and peak task memory on synthetic patent data."""

import gzip
import hashlib

import pyarrow.parquet as pq
import pytest

from grantbook import open_tables
from grantbook.analytics import facts, trends
from grantbook.cleaning.files import CleanCsvStore
from grantbook.models import topics
from grantbook.network import influence, ties
from grantbook.network.graph import InventorGraph
from grantbook.plans.load import load_clean_tables
from grantbook.plans.refresh import refresh
from grantbook.quality.identities import name_variants
from grantbook.schemas import CORE_TABLES
from grantbook.sources.delimited import read_columns
from grantbook.sources.link_store import LinkStore
from grantbook.sources.scratch import materialize
from tests.support import frame, collect_rows, settings, write_raw
from tests.work import recorded

MB = 1 << 20

LINKS_SCHEMA = "patent_id STRING, year INT, inventor_id STRING"


@pytest.fixture
def one_shuffle_partition(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield


@pytest.mark.usefixtures("as_on_a_cluster", "one_shuffle_partition")
def test_word_counting_bounds_task_memory(spark, tmp_path):
    text = " ".join(f"w{word}" for word in range(500))
    data_dir = write_raw(
        tmp_path,
        raw_patents=[(str(n), None, "2020") for n in range(3000)],
        raw_abstracts=[(str(n), text) for n in range(3000)],
    )
    with recorded(spark) as metrics:
        result = topics.find_topics(
            open_tables(spark, data_dir), topics=2, described_by=3
        )
    assert result.assignments.count() == 3000
    assert metrics.task_memory < 160 * MB


def test_candidate_paths_do_not_shuffle_string_ids(spark):
    ids = [hashlib.shake_128(bytes([n])).hexdigest(2000) for n in range(200)]
    links = [
        (f"p{n}", 2020, ids[(n + shift) % 200])
        for n in range(200)
        for shift in (0, 3, 20, 77)
    ]
    with recorded(spark) as metrics:
        assert (
            len(
                collect_rows(
                    ties.recommend_partners(frame(spark, links, LINKS_SCHEMA), 5)
                )
            )
            == 1000
        )
    assert metrics.shuffled_bytes < 4 * len(links) * len(ids[0])


@pytest.fixture(scope="module")
def lasting_teams(spark):
    """Graph of 50 four-person teams with 100 patents each, plus a chain attached to the first."""
    links = [
        (f"p{n}", 2020, f"i{n % 50 * 4 + member}")
        for n in range(5000)
        for member in range(4)
    ]
    links += [
        (f"c{n}", 2020, f"i{-n - endpoint}") for n in range(9) for endpoint in (0, 1)
    ]
    return InventorGraph.of(frame(spark, links, LINKS_SCHEMA).drop("year"))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_multi_hop_search_does_not_repeatedly_shuffle_graph(spark, lasting_teams):
    with recorded(spark) as metrics:
        distances = collect_rows(
            influence.distance_to_leaders(lasting_teams, leaders=1)
        )
    assert ("i-9", 9, "i0") in distances
    assert metrics.shuffled_rows < 5 * lasting_teams.memberships.count()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pagerank_does_not_shuffle_scores_per_patent(spark, lasting_teams):
    def count_shuffled_rows(iterations):
        with recorded(spark) as metrics:
            influence.pagerank(lasting_teams, iterations, damping=0.85)
        return metrics.shuffled_rows

    assert count_shuffled_rows(3) - count_shuffled_rows(1) < 5000


def test_load_does_not_shuffle_links_or_inventors_into_few_buckets(
    spark, example_dir, tmp_path
):
    tables = open_tables(spark, example_dir)
    store = CleanCsvStore(spark, str(tmp_path / "clean"))
    for name in CORE_TABLES:
        store.write(name, tables[name])
    with recorded(spark) as metrics:
        load_clean_tables(spark, store.path, str(tmp_path / "tables"))
    assert "inventor_id" not in metrics.below("Exchange")


def get_parquet_codecs(directory):
    return {file.suffixes[-2] for file in directory.rglob("part-*.parquet")}


def test_refresh_writes_zstd_parquet(spark, example_dir, tmp_path):
    refresh(
        spark,
        example_dir,
        *(str(tmp_path / name) for name in ("clean", "tables", "reports")),
    )
    assert get_parquet_codecs(tmp_path / "tables") == {".zstd"}


def test_resumed_refresh_writes_link_lookup_without_shuffle(
    spark, example_dir, tmp_path
):
    output_dirs = [str(tmp_path / name) for name in ("clean", "tables", "reports")]

    def interrupt(step):
        if step == "load_link_lookup":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        refresh(spark, example_dir, *output_dirs, on_step=interrupt)
    with recorded(spark) as metrics:
        refresh(spark, example_dir, *output_dirs)
    assert "lookup_by" in metrics.below("Sort")
    assert "lookup_by" not in metrics.below("Exchange")


def test_refresh_gzips_clean_files(spark, example_dir, tmp_path):
    refresh(
        spark,
        example_dir,
        *(str(tmp_path / name) for name in ("clean", "tables", "reports")),
    )
    assert {file.suffix for file in (tmp_path / "clean").rglob("part-*")} == {".gz"}
    part_file = next((tmp_path / "clean" / "clean_locations.csv").glob("part-*"))
    assert gzip.decompress(part_file.read_bytes()).startswith(b"location_id,country\n")


def test_multiline_parsing_shuffles_lines_only_once(spark, tmp_path):
    lines = "".join(f"{n}\tx\n" for n in range(50_000))
    (tmp_path / "in.tsv").write_text(f'a\tb\n"two\nlines"\tx\n{lines}')
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}), recorded(
        spark
    ) as metrics:
        assert read_columns(spark, f"{tmp_path}/in.tsv", ["a"]).count() == 50_001
    assert metrics.shuffled_rows < 51_000


def test_link_store_sorts_one_copy_per_task_without_duplicate_id_columns(
    spark, tmp_path
):
    columns = ["patent_id", "inventor_id", "company_id"]
    id_exprs = [f"md5(concat(id, '{name}')) AS {name}" for name in columns]
    links = materialize(spark.range(100_000, numPartitions=1).selectExpr(*id_exprs))
    with recorded(spark) as metrics:
        LinkStore(spark, str(tmp_path)).store(links, buckets=1, gather=False)
    assert metrics.task_memory < 40 * MB
    for name in columns:
        (file,) = (tmp_path / f"lookup_by={name.removesuffix('_id')}").rglob("part-*")
        stored = pq.ParquetFile(file).read().to_pydict()
        assert list(stored) == columns
        assert len(stored[name]) == 100_000 and stored[name] == sorted(stored[name])


@pytest.fixture(scope="module")
def many_mentions(spark, tmp_path_factory):
    data_dir = write_raw(
        tmp_path_factory.mktemp("mentions"),
        raw_patents=[(str(n), None, "2020") for n in range(50_000)],
        raw_inventors=[
            (str(n // 4), "0", f"{n % 999:036}", "A", "B", "L") for n in range(200_000)
        ],
        raw_assignees=[
            (str(n), "0", f"{n % 99:036}", None, "C") for n in range(50_000)
        ],
        raw_locations=[("L", None, "US")],
    )
    return open_tables(spark, data_dir)


@pytest.mark.usefixtures("as_on_a_cluster", "one_shuffle_partition")
def test_name_variants_holds_one_copy_of_mentions_per_task(spark, many_mentions):
    with recorded(spark) as metrics:
        assert (
            sum(row.patent_count for row in name_variants(many_mentions).collect())
            == 250_000
        )
    assert metrics.task_memory < 50 * MB


@pytest.mark.usefixtures("as_on_a_cluster", "one_shuffle_partition")
def test_patent_facts_does_not_hold_all_entity_types_in_one_task(spark, many_mentions):
    with recorded(spark) as metrics:
        facts_df = facts.patent_facts(many_mentions).drop("patent_id").distinct()
        assert [row[-3:] for row in collect_rows(facts_df)] == [(4, 1, 1)]
    assert metrics.task_memory < 70 * MB


@pytest.mark.usefixtures("as_on_a_cluster", "one_shuffle_partition")
def test_team_size_by_year_does_not_hold_all_entity_types_in_one_task(
    spark, many_mentions
):
    with recorded(spark) as metrics:
        assert collect_rows(trends.team_size_by_year(many_mentions)) == [
            (2020, 4, 50_000, 100, 0, 0)
        ]
    assert metrics.task_memory < 70 * MB
