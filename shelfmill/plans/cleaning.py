"""Text cleaning configuration, applied to raw lines, category names or phrases."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmill.functions.fields import with_pushdown_barrier
from shelfmill.functions.text import fold_case, replace_patterns, trim_controls
from shelfmill.operators.segmentation import Segmenter
from shelfmill.operators.skew import repartition_if_small


@dataclass(frozen=True)
class CleaningConfig:
    """Noise patterns and case sensitivity. Case folding runs first, so it affects which patterns match."""

    patterns: Sequence[str] = ()
    case_sensitive: bool = True

    def lines(self, lines: DataFrame) -> DataFrame:
        """Remove noise from the entire ``line_text``, including separators, before it is split into fields."""
        if self.patterns:
            lines = repartition_if_small(lines)
        case_folded = lines.withColumn(
            "line_text", fold_case(col("line_text"), self.case_sensitive)
        )
        return case_folded.withColumn(
            "line_text", replace_patterns(col("line_text"), self.patterns)
        )

    def names(self, df: DataFrame) -> DataFrame:
        """Add ``clean_name`` by removing noise from ``cat_name`` and trimming it. Drop null or empty results."""
        case_folded = repartition_if_small(df).withColumn(
            "_name", fold_case(col("cat_name"), self.case_sensitive)
        )
        clean_name = with_pushdown_barrier(
            trim_controls(replace_patterns(col("_name"), self.patterns))
        )
        return (
            case_folded.withColumn("clean_name", clean_name)
            .filter("clean_name != ''")
            .drop("_name")
        )

    def phrases(self, df: DataFrame, segmenter: Segmenter) -> DataFrame:
        """Segment ``cat_name`` into ``phrase``. Noise is replaced with a space so it acts as a word boundary."""
        if self.patterns:
            df = repartition_if_small(df)
        trimmed = df.withColumn(
            "_name", trim_controls(fold_case(col("cat_name"), self.case_sensitive))
        )
        return segmenter.segment(
            trimmed, replace_patterns(col("_name"), self.patterns, " ")
        ).drop("_name")


NO_CLEANING = CleaningConfig()
