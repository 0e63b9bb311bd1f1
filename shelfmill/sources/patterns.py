"""Noise patterns: Java regular expressions applied in order and deduplicated by first occurrence."""

import re
from collections.abc import Iterable

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmill.sources.filesystem import FileSystem

# Patterns are embedded in the query plan, so longer lists are rejected.
MAX_PATTERNS = 10_000


def read_pattern_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Read one pattern per line, skipping empty lines and preserving leading and trailing spaces."""
    lines = (
        (f"{path}, line {line_number}", line)
        for path in paths
        for line_number, line in enumerate(
            re.split("\r\n?|\n", FileSystem(spark, path).read_small_file(path)), 1
        )
    )
    return list(_get_first_positions(spark, lines))


def numbered_patterns(patterns_df: DataFrame) -> dict[str, int]:
    """Map each pattern in a ``(pattern_no, regex)`` table to its lowest ``pattern_no``, in that order."""
    non_empty_df = patterns_df.filter(col("regex") != "").select("pattern_no", "regex")
    return _get_first_positions(
        patterns_df.sparkSession,
        non_empty_df.orderBy("pattern_no").take(MAX_PATTERNS + 1),
    )


def _get_first_positions(spark: SparkSession, lines: Iterable[tuple]) -> dict:
    entries = [(position, pattern) for position, pattern in lines if pattern]
    if len(entries) > MAX_PATTERNS:
        raise ValueError(f"there are more than {MAX_PATTERNS} patterns")
    compile_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile
    first_positions = {}
    for position, pattern in entries:
        try:
            compile_pattern(pattern)
        except IllegalArgumentException as error:
            raise ValueError(f"invalid pattern ({position}): {error}") from None
        first_positions.setdefault(pattern, position)
    return first_positions
