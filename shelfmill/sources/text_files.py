"""Line-based text file readers and writers for sorted ``key TAB value`` output."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    replace,
    spark_partition_id,
    split,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shelfmill.functions.text import replace_line_breaks
from shelfmill.sources.filesystem import FileSystem
from shelfmill.sources.tables import create_file_stream_reader

log = logging.getLogger(__name__)

_COUNTERS_FILE = "_counters.json"
_METADATA_FILE = "_note.json"
_LOW_31_BITS_MASK = 2**31 - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file, folder or glob as ``(file_name, line_text)``.

    LF, CR and CRLF all terminate a line, a leading byte order mark is dropped, and invalid UTF-8 bytes
    become U+FFFD. Large files are split across tasks and compressed files are decompressed.
    """
    return _decode_lines(spark.read.text(path))


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a folder or glob. See :func:`read_lines`."""
    return _decode_lines(create_file_stream_reader(spark, files_per_batch).text(path))


def _decode_lines(raw_df: DataFrame) -> DataFrame:
    # Spark reports a URI-encoded file name, where a plus sign is literal and must not decode to a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return raw_df.select(
        file_name.alias("file_name"), make_valid_utf8("value").alias("line_text")
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_pairs` output as ``(shard, key, value)``, where ``shard`` is the part file number."""
    key_value = split("value", "\t", 2)
    return spark.read.text(path).select(
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
        .cast("int")
        .alias("shard"),
        key_value[0].alias("key"),
        key_value[1].alias("value"),
    )


def read_counters(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return the counters for the output at ``path``, or None if no completed output exists."""
    fs = FileSystem(spark, path)
    counters_path = f"{path}/{_COUNTERS_FILE}"
    return (
        json.loads(fs.read_small_file(counters_path))
        if fs.exists(counters_path)
        else None
    )


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the metadata saved with the output at ``path``, or None if there is none."""
    fs = FileSystem(spark, path)
    metadata_path = f"{path}/{_METADATA_FILE}"
    return (
        json.loads(fs.read_small_file(metadata_path))
        if fs.exists(metadata_path)
        else None
    )


def write_pairs(
    rows: DataFrame, path: str, key: str, value: str, **layout
) -> dict[str, int]:
    """Write ``rows`` to a new folder with :meth:`TextOutput.write_pairs` and return the counters."""
    with text_output(rows.sparkSession, path) as sink:
        sink.write_pairs(rows, key, value, **layout)
    return sink.counters


@contextmanager
def text_output(
    spark: SparkSession, path: str, note: Mapping | None = None
) -> Iterator["TextOutput"]:
    """Yield a write-once sink, published with its counters only if the block succeeds. ``path`` must not exist."""
    fs = FileSystem(spark, path)
    with fs.publish(path) as staging_path:
        sink = TextOutput(fs, staging_path)
        yield sink
        fs.write_small_file(
            f"{staging_path}/{_COUNTERS_FILE}", json.dumps(sink.counters)
        )
        if note is not None:
            fs.write_small_file(f"{staging_path}/{_METADATA_FILE}", json.dumps(note))
    log.info("wrote %s: %s", path, sink.counters)


class TextOutput:
    """Writer for sorted, unquoted ``key TAB value`` files. Nulls become empty strings and line breaks become spaces.

    On any file system, tasks sort and write consecutive *runs* of a file in parallel, which are then concatenated.
    Counters are observed in the write tasks, so retried and speculative tasks cannot inflate them.
    """

    def __init__(self, fs: FileSystem, folder: str):
        self._files, self._folder = fs, folder
        self._runs: dict[int, list[tuple[int, int, str]]] = defaultdict(list)
        self.counters: dict[str, int] = {}

    def add(self, counters: Mapping[str, int | None]) -> None:
        for name, increment in counters.items():
            self.counters[name] = self.counters.get(name, 0) + (increment or 0)

    def write_pairs(
        self,
        rows: DataFrame,
        key: str,
        value: str,
        *,
        then_by: Sequence[str] = (),
        shards: int | None = None,
        total_order: bool = False,
        only: Column | None = None,
        counters: Mapping[str, Column] | None = None,
    ) -> None:
        """Write one line per row, sorted by ``key`` and then ``then_by``, and update the ``rows_written`` counter.

        If ``shards`` is set, write exactly that many sorted files, with each key in a single file. Otherwise, write
        one sorted file per partition, which avoids a shuffle unless ``total_order`` requests a global sort.
        Rows that fail the ``only`` filter are not written but are still included in the ``counters`` aggregates.
        """
        sort_cols = [key, *then_by]
        only = lit(True) if only is None else only
        metrics = {**(counters or {}), "rows_written": count_if(only)}
        if shards is None:
            with self._counting(
                rows.repartitionByRange(*sort_cols) if total_order else rows, metrics
            ) as observed_df:
                observed_df.filter(only).sortWithinPartitions(*sort_cols).select(
                    _format_line(key, value)
                ).write.text(self._folder)
        else:
            sharded_df = rows.withColumns(
                {"_shard": _shard(rows, key, shards), "_run": lit(0)}
            )
            with self._counting(
                _repartition_by_range(sharded_df, sort_cols), metrics
            ) as observed_df:
                self._write_runs(
                    observed_df.filter(only), sort_cols, _format_line(key, value)
                )
            self._splice({shard: [shard] for shard in range(shards)})

    def write_pieces(
        self, chunks: DataFrame, key: str, value: str, shards: int | None = None
    ) -> None:
        """Write chunked values like :meth:`write_pairs`, one line per key, without assembling lines in memory.

        All but the last chunk of a key end with a space instead of a newline, and go into runs interleaved with
        those of the other rows. If ``shards`` is not set, all multi-chunk keys share one additional file.
        """
        multi_chunk_df = chunks.filter("parts > 1")
        shard = _shard(chunks, key, 1 if shards is None else shards)
        # Safe to collect: each of these keys spans several chunks, so there are fewer keys than files to concatenate.
        boundary_keys = sorted(
            k for (k,) in multi_chunk_df.filter("part_no = 0").select(key).collect()
        )
        if shards is None or not boundary_keys:
            self.write_pairs(chunks.filter("parts = 1"), key, value, shards=shards)
        if not boundary_keys:
            return
        sharded_df = (multi_chunk_df if shards is None else chunks).withColumn(
            "_shard", shard
        )
        run = 2 * _bisect_right(boundary_keys, col(key))
        is_last = expr("part_no = parts - 1")
        text = when(col("part_no") == 0, _format_line(key, value)).otherwise(
            replace_line_breaks(col(value))
        )
        last_chunks = _repartition_by_range(
            sharded_df.filter(is_last).withColumn("_run", run), [key]
        )
        with self._counting(last_chunks, {"rows_written": count("*")}) as observed_df:
            self._write_runs(observed_df, [key], text)
        leading_chunks = _repartition_by_range(
            sharded_df.filter(~is_last).withColumn("_run", run - 1), [key, "part_no"]
        )
        self._write_runs(leading_chunks, [key, "part_no"], text, after_each=" ")
        first_file_no = len(self._files.entries(self._folder))
        self._splice({first_file_no + shard: [shard] for shard in range(shards or 1)})

    def write_ranges(
        self,
        numbered_df: DataFrame,
        key: str,
        value: str,
        sort_col: str,
        single_file: bool,
    ) -> None:
        """Write the sorted output of ``number_ranges`` in ``sort_col`` order, without another shuffle."""
        sharded_df = numbered_df.withColumnsRenamed(
            {"range_no": "_shard", "range_part": "_run"}
        )
        with self._counting(sharded_df, {"rows_written": count("*")}) as observed_df:
            self._write_runs(observed_df, [sort_col], _format_line(key, value))
        ranges = sorted(self._runs)
        self._splice(
            dict(
                enumerate(
                    [ranges]
                    if single_file or not ranges
                    else ([range_no] for range_no in ranges)
                )
            )
        )

    @contextmanager
    def _counting(
        self, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> Iterator[DataFrame]:
        observation = Observation()
        yield rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        self.add(observation.get)

    def _write_runs(
        self,
        rows: DataFrame,
        sort_cols: Sequence[str],
        text: Column,
        after_each: str = "\n",
    ) -> None:
        """Write one file per task, ``_shard`` and ``_run``. A run can span consecutive tasks."""
        folder = f"{self._folder}-runs-{ord(after_each)}"
        lines = rows.sortWithinPartitions("_shard", "_run", *sort_cols).select(
            "_shard", "_run", text
        )
        lines.toDF("shard", "run", "value").write.partitionBy("shard", "run").text(
            folder, lineSep=after_each
        )
        for shard, _ in self._files.entries(folder):
            for run, _ in self._files.entries(f"{folder}/{shard}"):
                for name, _ in self._files.entries(f"{folder}/{shard}/{run}"):
                    sort_key = int(run.removeprefix("run=")), int(name.split("-")[1])
                    self._runs[int(shard.removeprefix("shard="))].append(
                        (*sort_key, f"{folder}/{shard}/{run}/{name}")
                    )

    def _splice(self, shards_by_file: Mapping[int, Sequence[int]]) -> None:
        """Build each part file by concatenating the runs of its shards."""
        if not self._files.exists(f"{self._folder}/_SUCCESS"):
            self._files.write_small_file(f"{self._folder}/_SUCCESS", "")
        for file_no, shards in shards_by_file.items():
            runs = [path for shard in shards for *_, path in sorted(self._runs[shard])]
            self._files.splice(runs, f"{self._folder}/part-{file_no:05d}")


def _format_line(key: str, value: str) -> Column:
    return replace_line_breaks(
        concat_ws(
            "\t",
            *(coalesce(col(name).cast("string"), lit("")) for name in (key, value)),
        )
    )


def _shard(rows: DataFrame, key: str, shards: int) -> Column:
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    key_hash = (
        col(key)
        if isinstance(rows.schema[key].dataType, IntegralType)
        else xxhash64(key)
    )
    return (key_hash.bitwiseAND(_LOW_31_BITS_MASK) % shards).cast("int")


def _repartition_by_range(sharded_df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    # Break ties by input partition ID so that even a single key's rows can be sorted across multiple tasks.
    return sharded_df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        "_shard", *sort_cols, "_origin"
    )


def _bisect_right(sorted_values: Sequence, value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    values = lit(list(sorted_values))
    return aggregate(
        lit(steps),
        lit(0),
        lambda n, step: when(get(values, n + step - 1) <= value, n + step).otherwise(n),
    )
