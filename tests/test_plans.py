"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest

from shelfmill.plans import estimates, names, words
from shelfmill.queries.catalogue import Catalogue
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def catalogue(spark, folders) -> Catalogue:
    return Catalogue(spark, folders["small"])


def test_top_names_prunes_columns_shuffles_once_and_avoids_python_udfs(catalogue):
    plan = get_physical_plan(
        names.top_names(names.name_counts(catalogue.table("category_lines")), 10)
    )
    assert (
        "ReadSchema: struct<line_text:string>" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Python" not in plan
    )


def test_filters_do_not_duplicate_cleaning_or_split_expressions(catalogue):
    plan = get_physical_plan(
        names.name_counts(catalogue.table("category_lines"), catalogue.cleaning())
    )
    assert (
        plan.count("regexp_replace(") == len(catalogue.patterns)
        and plan.count("split(") == 1
    )


@pytest.mark.parametrize("analysis", [words.shop_word_counts, words.vocabulary])
def test_names_are_segmented_once_and_before_any_shuffle(catalogue, analysis):
    plan = get_physical_plan(analysis(catalogue.phrases()))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan.split("ArrowEvalPython")[1]
    )


def test_sampling_applies_partial_limit_before_shuffle(catalogue):
    plan = get_physical_plan(
        estimates.sample_by_shop(catalogue.table("category_lines"), 3, seed=0)
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_trending_words_pushes_down_export_time_filter(catalogue):
    trends = words.find_trending_words(
        catalogue.table("category_lines"),
        catalogue.cleaning(),
        catalogue.segmenter,
        7,
        5,
    )
    assert "GreaterThanOrEqual(exported_at" in get_physical_plan(trends)
