"""Shared query inputs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.segmentation import DictionarySegmenter
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.words import shop_word_counts
from shelfmill.sources.patterns import numbered_patterns
from shelfmill.sources.scratch import materialize
from shelfmill.sources.tables import read_table


@dataclass
class Catalogue:
    """Reads a directory of tables and applies its noise patterns and dictionary to the category names."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("shop_categories")

    @cached_property
    def patterns(self) -> dict[str, int]:
        return numbered_patterns(self.table("skip_patterns"))

    @cached_property
    def segmenter(self) -> DictionarySegmenter:
        return DictionarySegmenter(self.table("segment_words"))

    def cleaning(self, case_sensitive: bool = False) -> CleaningConfig:
        return CleaningConfig(list(self.patterns), case_sensitive)

    def clean_names(self) -> DataFrame:
        """Return the categories with a lowercase ``clean_name``, dropping rows where it is null or empty."""
        return self.cleaning().names(self.categories)

    def phrases(self) -> DataFrame:
        """Return the categories with each name segmented into a lowercase ``phrase``."""
        return self.cleaning().phrases(self.categories, self.segmenter)

    def word_counts(self) -> DataFrame:
        """Return ``(shop_id, word, cnt)``, materialized so that the names are segmented only once."""
        return materialize(shop_word_counts(self.phrases()))
