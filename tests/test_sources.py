import gzip
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfmill.sources import patterns
from shelfmill.sources.filesystem import FileSystem
from shelfmill.sources.scratch import materialize, scratch_path, scratch_scope
from shelfmill.sources.sequence_files import read_sequence_files, write_count_pairs
from shelfmill.sources.text_files import (
    read_counters,
    read_lines,
    read_pairs,
    write_pairs,
)
from tests.support import (
    LOW_LIMITS_CONF,
    collect_multiset,
    read_output_lines,
    create_df,
)


def test_read_lines_splits_on_lf_cr_crlf_and_replaces_invalid_bytes(spark, tmp_path):
    # Synthetic input with deliberately invalid UTF-8.
    (tmp_path / "a 名+%.txt").write_bytes(
        b"\xef\xbb\xbfa\rb\n\r\nc\xe7\x8f\n\x80\xff\n\t last\x02"
    )
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"x\nx\n"))
    expected = [
        ("a 名+%.txt", line)
        for line in ["a", "b", "", "c\ufffd", "\ufffd\ufffd", "\t last\x02"]
    ]
    assert collect_multiset(read_lines(spark, f"{tmp_path}/*.txt")) == Counter(expected)
    assert collect_multiset(read_lines(spark, str(tmp_path))) == Counter(
        expected + [("packed.txt.gz", "x")] * 2
    )


def test_patterns_are_deduplicated_preserving_order_and_whitespace(spark, tmp_path):
    (tmp_path / "one").write_bytes("\ufeffb\r\n\r\n a \rb\n".encode())
    (tmp_path / "two").write_text("c\nb")
    assert patterns.read_pattern_files(
        spark, [f"{tmp_path}/one", f"{tmp_path}/two"]
    ) == ["b", " a ", "c"]


def test_invalid_pattern_error_reports_file_and_line(spark, tmp_path):
    (tmp_path / "bad").write_text("fine\n[open\n")
    with pytest.raises(ValueError, match="bad, line 2"):
        patterns.read_pattern_files(spark, [f"{tmp_path}/bad"])


def test_exceeding_pattern_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(patterns, "MAX_PATTERNS", 2)
    with pytest.raises(ValueError, match="more than 2"):
        patterns.numbered_patterns(
            create_df(spark, enumerate("abc"), "pattern_no bigint, regex string")
        )


@pytest.fixture
def pairs(spark, configure):
    configure({**LOW_LIMITS_CONF, "spark.sql.shuffle.partitions": 12})
    rng = random.Random(0)
    rows = [
        (rng.choice([4, 4, 4, -3, 2**40, rng.randrange(100) * 5]), f' "{n % 50}\\ ')
        for n in range(500)
    ]
    return rows, create_df(spark, rows, "key bigint, value string")


def test_writes_one_sorted_file_per_partition_by_default(pairs, tmp_path):
    rows, df = pairs
    assert write_pairs(df.repartition(4), f"{tmp_path}/out", "key", "value") == {
        "rows_written": len(rows)
    }
    keys = [
        [int(line.split("\t")[0]) for line in lines]
        for lines in read_output_lines(tmp_path / "out")
    ]
    assert len(keys) == 4 and all(part == sorted(part) for part in keys)
    assert sorted(sum(keys, [])) == sorted(key for key, _ in rows)


@pytest.mark.parametrize("layout", [{"total_order": True}, {"shards": 1}], ids=str)
def test_output_is_globally_sorted_across_files(pairs, tmp_path, layout):
    rows, df = pairs
    counters = write_pairs(
        df,
        f"{tmp_path}/out",
        "key",
        "value",
        then_by=["value"],
        counters={"sum": F.sum("key")},
        **layout,
    )
    files = read_output_lines(tmp_path / "out")
    assert sum(files, []) == [f"{key}\t{value}" for key, value in sorted(rows)]
    assert (len(files) == 1) == ("shards" in layout)
    assert counters == {"sum": sum(key for key, _ in rows), "rows_written": len(rows)}
    assert read_counters(df.sparkSession, f"{tmp_path}/out") == counters


@pytest.mark.parametrize("moves_blocks", [True, False])
def test_shards_are_sorted_by_multiple_tasks_on_any_filesystem(
    spark, pairs, tmp_path, monkeypatch, moves_blocks
):
    original_splice = FileSystem.splice
    runs_per_file = []

    def fake_concatenate(self, first, others):
        target, *rest = (Path(path.removeprefix("file:")) for path in (first, *others))
        target.write_bytes(b"".join(path.read_bytes() for path in (target, *rest)))
        target.with_name(f".{target.name}.crc").unlink()

    def splice_spy(self, part_files, target):
        runs_per_file.append(len(part_files))
        original_splice(self, part_files, target)

    monkeypatch.setattr(FileSystem, "splice", splice_spy)
    if moves_blocks:
        monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, path: True)
        monkeypatch.setattr(FileSystem, "concatenate", fake_concatenate)
    rows, df = pairs
    write_pairs(df, f"{tmp_path}/out", "key", "value", shards=5)
    assert max(runs_per_file) > 2

    keys = [
        [int(line.split("\t")[0]) for line in lines]
        for lines in read_output_lines(tmp_path / "out")
    ]
    assert len(keys) == 5 and [] in keys
    assert all(shard == sorted(shard) for shard in keys)
    expected = Counter((key % 2**31 % 5, str(key), value) for key, value in rows)
    assert collect_multiset(read_pairs(spark, f"{tmp_path}/out")) == expected


def test_writes_one_line_per_row(spark, tmp_path):
    write_pairs(
        create_df(spark, [("a", None), ("b", "x\r\ny\tz")], "k string, v string"),
        f"{tmp_path}/out",
        "k",
        "v",
    )
    assert sum(read_output_lines(tmp_path / "out"), []) == ["a\t", "b\tx  y\tz"]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "id", "if(id = 50, raise_error('boom'), 'v') AS value"
    )
    with pytest.raises(Exception, match="boom"):
        write_pairs(df, f"{tmp_path}/out", "id", "value", shards=2)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("write", [write_pairs, write_count_pairs])
def test_existing_output_is_not_overwritten(spark, tmp_path, write):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        write(create_df(spark, [("a", 1)], "k string, v int"), str(tmp_path), "k", "v")
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_count_pairs_round_trip_and_are_hadoop_compatible(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda df: pytest.fail("rows went through Python")),
    )
    rows = [('a long "名"\n\x00🎀', 2**31 - 1), ("", -1), ("b", 0)]
    write_count_pairs(
        create_df(spark, rows, "k string, v bigint").coalesce(1),
        f"{tmp_path}/out",
        "k",
        "v",
    )
    assert collect_multiset(read_sequence_files(spark, f"{tmp_path}/out")) == Counter(
        (key, str(count)) for key, count in rows
    )
    assert spark.sparkContext.sequenceFile(f"{tmp_path}/out").collect() == rows
    assert (
        b"io.Text org.apache.hadoop.io.IntWritable"
        in next((tmp_path / "out").glob("part-*")).read_bytes()
    )


def test_export_fails_when_count_overflows_int32(spark, tmp_path):
    with pytest.raises(Exception, match="32-bit count: big 2147483648"):
        write_count_pairs(
            create_df(spark, [("big", 2**31)], "k string, v bigint"),
            f"{tmp_path}/out",
            "k",
            "v",
        )
    assert list(tmp_path.iterdir()) == []


def test_reads_compressed_sequence_files_with_long_keys(spark, tmp_path):
    records = spark.sparkContext.parallelize([(2**40, "a\x01b"), (2**41, "")], 1)
    records.saveAsSequenceFile(
        f"{tmp_path}/in", "org.apache.hadoop.io.compress.DefaultCodec"
    )
    assert collect_multiset(read_sequence_files(spark, f"{tmp_path}/in")) == Counter(
        [(str(2**40), "a\x01b"), (str(2**41), "")]
    )


def test_scratch_path_uses_checkpoint_dir(spark, tmp_path):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, _jvm=spark._jvm, _jsc=spark._jsc, conf=conf
    )
    assert scratch_path(session, "rows").startswith(f"{tmp_path}/")


def test_materialize_preserves_session_config(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    assert materialize(spark.range(3).distinct()).count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(outer_df)
        assert scoped_df.count() == 3
    assert not any(
        FileSystem(spark, path).exists(path) for path in scoped_df.inputFiles()
    )
    assert materialize(outer_df).count() == 3
