import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmill import cli
from shelfmill.jobs import exports, text_jobs
from shelfmill.jobs.catalog_run import run_catalog_jobs
from shelfmill.operators.segmentation import ExternalSegmenter
from shelfmill.queries.search import word_shop_index
from shelfmill.settings import MAX_VALUE_BYTES
from shelfmill.sources.scratch import scratch_path
from shelfmill.sources.sequence_files import write_sequence_files
from tests.support import LOW_LIMITS_CONF, read_output_lines, create_df
from tests.workload import recorded

CATEGORY_LINES = [
    "1\t0\t7\tTea\x02",
    "2\t0\t7\t tea \x02",
    "3\t0\t007\t&amp;Tea\x02",
    "4\t0\t8\t",
    "5\t0\t8\t\x02",
    "6\t0\t9\tTea\t\t",
    "7\t0\t9\tTea\tx",
    "8\t0\t9\t&amp;",
    "9\t0\tabc\tTea",
    "",
]
COMMODITY_RECORDS = [
    "\x01".join([commodity, *["-"] * 59, *rest])
    for commodity, *rest in [
        ("5000000000", "p", "q", "r", "s", "t", "u"),
        ("5000000000", "a", "b", "c", "d", "e"),
        ("2", "", "", "", "", "e"),
        ("3", "a", "b", "c", "d", "", "z"),
        ("4", "a", "b", "c", "d", ""),
        ("x", "a", "b", "c", "d", "e"),
    ]
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "categories").write_bytes(
        "".join(f"{line}\r\n" for line in CATEGORY_LINES).encode()
    )
    (input_dir / "texts").write_bytes(
        "a  B\tc\x02\n\nb&amp;\x0bb\u3000c\fb a&lt; a".encode()
    )
    (input_dir / "entities").write_text("&[a-z]+;\n")
    records = [(2**40 + i, text) for i, text in enumerate(COMMODITY_RECORDS)]
    spark.sparkContext.parallelize(records, 2).saveAsSequenceFile(
        f"{input_dir}/commodities"
    )
    return input_dir


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def test_rank_names_writes_single_file_in_ascending_count_order(spark, inputs, out):
    counters = text_jobs.rank_names(spark, f"{inputs}/categories", str(out))
    assert read_output_lines(out) == [
        ["1\t", "1\t&amp;", "1\t&amp;Tea", "1\ttea", "3\tTea"]
    ]
    assert counters == {"rows_read": 10, "accepted": 7, "rows_written": 5}
    assert [path.name for path in out.parent.iterdir()] == ["out"]


def test_skip_patterns_apply_before_splitting_and_can_invalidate_a_line(
    spark, inputs, out, capsys
):
    cli.main(
        [
            "rank-names",
            f"{inputs}/categories",
            str(out),
            "--ignore-case",
            "--skip",
            f"{inputs}/entities",
        ]
    )
    assert read_output_lines(out) == [["1\t", "5\ttea"]]
    assert json.loads(capsys.readouterr().out) == {
        "rows_read": 10,
        "accepted": 6,
        "rows_written": 2,
    }


def test_shop_documents_writes_three_shards_and_keeps_empty_documents(
    spark, inputs, out
):
    pattern_files = [f"{inputs}/entities"]
    counters = text_jobs.build_shop_documents(
        spark, f"{inputs}/categories", str(out), pattern_files=pattern_files
    )
    assert read_output_lines(out) == [["9\tTea"], ["7\tTea Tea tea"], ["8\t"]]
    assert counters == {"rows_read": 10, "accepted": 6, "uncut": 0, "rows_written": 3}


@pytest.mark.parametrize(
    ("options", "words"),
    [
        ([], "2 3mm 新珍珠项链"),
        (["--no-segmentation"], "2-3mm新珍珠项链"),
        (["--dictionary", "{folder}/words"], "2 3mm 新 珍珠 项链"),
        (
            ["--plug-in", "shelfmill.queries.documents:character_pair_segmenter"],
            "2-3mm 新珍 珠项 链",
        ),
    ],
)
def test_cli_segmentation_options(spark, tmp_path, out, options, words):
    (tmp_path / "in").write_bytes("1\t0\t7\t2-3mm新珍珠项链\x02\n".encode())
    create_df(spark, [("珍珠",), ("项链",)], "word string").write.parquet(
        f"{tmp_path}/words"
    )
    options = [option.format(folder=tmp_path) for option in options]
    cli.main(["shop-documents", f"{tmp_path}/in", str(out), "--shards", "1", *options])
    assert read_output_lines(out) == [[f"7\t{words}"]]


@pytest.mark.parametrize("shards", [3, None])
def test_chunked_document_is_written_as_single_line(
    spark, configure, tmp_path, out, shards
):
    configure({**LOW_LIMITS_CONF, MAX_VALUE_BYTES.key: 200})
    sizes = {1: 2, 4: 300, 7: 200, 10: 1, 11: 3, 13: 90, 16: 1, 18: 120}
    names = {
        shop: [f"n{i * 7 % size:03d}" for i in range(size)]
        for shop, size in sizes.items()
    }
    (tmp_path / "in").write_text(
        "".join(f"1\t0\t{shop}\t{name}\n" for shop in names for name in names[shop])
    )
    counters = text_jobs.build_shop_documents(
        spark, f"{tmp_path}/in", str(out), shards=shards
    )
    assert counters["accepted"] == sum(sizes.values()) and counters[
        "rows_written"
    ] == len(sizes)
    files = [
        [(int(line.split("\t")[0]), line) for line in lines]
        for lines in read_output_lines(out)
    ]
    assert sorted(sum(files, [])) == [
        (shop, f"{shop}\t{' '.join(sorted(words))}") for shop, words in names.items()
    ]
    assert all(lines == sorted(lines) for lines in files) and len(files) == (
        shards or len(files)
    )


def test_segmentation_failures_are_counted_and_logged(spark, inputs, out, caplog):
    failing_segmenter = ExternalSegmenter(lambda: lambda text: 1 / 0)
    counters = text_jobs.build_shop_documents(
        spark, f"{inputs}/categories", str(out), segmenter=failing_segmenter
    )
    assert counters["uncut"] == 5 and "failed on 5 of 6 names" in caplog.text


def test_jobs_clean_up_intermediate_tables(spark, inputs, out):
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file://")).parent
    paths_before = set(scratch_dir.iterdir())
    text_jobs.build_shop_documents(
        spark, f"{inputs}/categories", str(out / "documents")
    )
    text_jobs.extract_commodity_paths(
        spark, f"{inputs}/commodities", str(out / "paths")
    )
    assert set(scratch_dir.iterdir()) == paths_before


def test_extract_commodity_paths(spark, inputs, out):
    counters = text_jobs.extract_commodity_paths(
        spark, f"{inputs}/commodities", str(out)
    )
    assert sorted(sum(read_output_lines(out), [])) == [
        "2\t//e",
        "3\ta/b/cd",
        "5000000000\ta/b/cde p/q/rst",
    ]
    assert counters == {"rows_read": 6, "accepted": 4, "rows_written": 3}


@pytest.mark.parametrize(
    ("job", "source", "message"),
    [
        (text_jobs.build_shop_documents, "categories", "bad shop id: 9\t0\tabc"),
        (text_jobs.extract_commodity_paths, "commodities", "short_record at id 4"),
    ],
)
def test_strict_mode_fails_on_invalid_input_without_partial_output(
    spark, inputs, out, job, source, message
):
    with pytest.raises(Exception, match=message):
        job(spark, f"{inputs}/{source}", str(out), strict=True)
    assert list(out.parent.iterdir()) == []


def test_strict_mode_still_drops_lines_with_wrong_field_count(spark, tmp_path, out):
    (tmp_path / "in").write_text("1\t0\t7\ta\n1\t0\tx\n\n1\t0\tx\ta\tb\n")
    assert (
        text_jobs.build_shop_documents(spark, f"{tmp_path}/in", str(out), strict=True)[
            "accepted"
        ]
        == 1
    )


def test_word_counts(spark, inputs, out):
    options = {"case_sensitive": False, "pattern_files": [f"{inputs}/entities"]}
    counters = text_jobs.count_words(spark, f"{inputs}/texts", str(out), **options)
    assert sorted(sum(read_output_lines(out), [])) == [
        "a\t3",
        "b\t2",
        "b\x0bb\u3000c\t1",
        "c\x02\t1",
    ]
    assert counters == {"rows_read": 3, "accepted": 7, "rows_written": 4}


def test_ranking_sums_exported_counts_across_runs(spark, tmp_path, out):
    for run_id, names in enumerate([["b", " a", "b", None], ["a\x02", "c", "a"]]):
        exports.export_name_counts(
            create_df(spark, zip(names), "cat_name string"), f"{tmp_path}/run{run_id}"
        )
    ranking_df = exports.rank_tally_files(
        spark, f"{tmp_path}/run*", str(out), single_file=True
    )
    assert read_output_lines(out) == [["1\tc", "2\tb", "3\ta"]]
    assert sorted(ranking_df.collect()) == [(1, 1, "c"), (2, 2, "b"), (3, 3, "a")]


def test_ranking_is_globally_sorted_across_files(spark, configure, tmp_path, out):
    configure(LOW_LIMITS_CONF)
    names = [f"name {i % (1 + i % 40)}" for i in range(600)]
    counts = exports.export_name_counts(
        create_df(spark, zip(names), "cat_name string"), f"{tmp_path}/counts"
    ).collect()
    exports.rank_tally_files(spark, f"{tmp_path}/counts", str(out))
    expected = [
        f"{cnt}\t{value}"
        for cnt, value in sorted((cnt, value) for value, cnt in counts)
    ]
    assert (
        len(read_output_lines(out)) == 3 and sum(read_output_lines(out), []) == expected
    )


def test_resumed_run_skips_completed_jobs(spark, inputs, tmp_path, out):
    def run_jobs(
        output_dir: Path, categories: str, commodities: str, **options
    ) -> list:
        sources = (f"{inputs}/{name}" for name in (categories, commodities, "texts"))
        return run_catalog_jobs(
            spark, *sources, str(output_dir), segment=False, **options
        ).collect()

    with pytest.raises(Exception, match="missing"):
        run_jobs(out, "categories", "missing")
    assert sorted(path.name for path in out.iterdir()) == [
        "name_ranking",
        "shop_documents",
    ]
    with pytest.raises(ValueError, match="other options"):
        run_jobs(out, "categories", "commodities", pattern_files=[f"{inputs}/entities"])

    report = run_jobs(out, "no-longer-needed", "commodities")
    assert report == [
        ("name_ranking", 10, 7, 5),
        ("shop_documents", 10, 6, 3),
        ("commodity_paths", 6, 4, 3),
        ("word_counts", 3, 7, 6),
    ]
    assert run_jobs(tmp_path / "unbroken", "categories", "commodities") == report
    assert all(
        read_output_lines(out / row.job)
        == read_output_lines(tmp_path / "unbroken" / row.job)
        for row in report
    )


def test_catalog_run_scans_parsed_inputs_only_once(spark, inputs, tmp_path, out):
    """Check total rows read using repeated synthetic inputs, including empty and invalid records."""
    (tmp_path / "categories").write_text(
        "".join(f"{line}\n" for line in CATEGORY_LINES * 100)
    )
    spark.sparkContext.parallelize(
        enumerate(COMMODITY_RECORDS * 100), 2
    ).saveAsSequenceFile(f"{tmp_path}/commodities")
    sources = f"{tmp_path}/categories", f"{tmp_path}/commodities", f"{inputs}/texts"
    with recorded(spark, tmp_path) as metrics:
        report = run_catalog_jobs(spark, *sources, str(out), segment=False).collect()
    assert report[1:3] == [
        ("shop_documents", 1000, 600, 3),
        ("commodity_paths", 600, 400, 3),
    ]
    assert read_output_lines(out / "shop_documents")[::2] == [
        ["9\t" + " ".join(["&amp;"] * 100 + ["Tea"] * 100)],
        ["8\t"],
    ]
    assert metrics.read_rows() < 3 * 1000 + 2 * 600 + 100


def test_catalog_run_writes_empty_outputs_for_empty_inputs(spark, tmp_path, out):
    (tmp_path / "lines").write_text("")
    write_sequence_files(
        create_df(spark, [], "key bigint, value string"), f"{tmp_path}/commodities"
    )
    report_df = run_catalog_jobs(
        spark,
        f"{tmp_path}/lines",
        f"{tmp_path}/commodities",
        f"{tmp_path}/lines",
        str(out),
    )
    assert [row[1:] for row in report_df.collect()] == [(0, 0, 0)] * 4
    assert read_output_lines(out / "shop_documents") == [[], [], []]


def test_cli_runs_query_by_name(spark, folders, tmp_path):
    cli.main(["query", "top_category_names", folders["small"], f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
    cli.main(
        ["query", "export_categories_sharded", folders["small"], f"{tmp_path}/shards"]
    )
    assert len(read_output_lines(tmp_path / "shards")) == 8


def test_index_shards_are_sorted_and_disjoint(spark, folders, out):
    word_shop_index(spark, folders["odd"], str(out), shards=4)
    shards = [pq.read_table(path)["word"].to_pylist() for path in out.glob("part-*")]
    assert len(shards) == 4 and all(words == sorted(words) for words in shards)
    assert len(set().union(*shards)) == sum(map(len, shards))
