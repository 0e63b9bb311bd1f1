from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from shelfmill.functions import text
from shelfmill.functions.dates import utc_date
from shelfmill.functions.fields import parse_integer, split_fields
from tests import brute_force
from tests.odd_tables import FRAGMENTS, EDGE_CASE_IDS, PATTERNS
from tests.support import create_df


def evaluate(spark, build_expr, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(build_expr(col("value"))).collect()]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "\t", "\n", "#tag"])).map("".join),
        min_size=30,
    )
)
def test_text_functions_match_brute_force(spark, texts):
    patterns = list(filter(None, PATTERNS))

    def apply_text_functions(value):
        return struct(
            text.trim_controls(value),
            text.replace_patterns(value, patterns),
            text.replace_patterns(value, patterns, " "),
            text.split_on_whitespace(value),
            split_fields(value, "\t"),
        )

    assert [tuple(row) for row in evaluate(spark, apply_text_functions, texts)] == [
        (
            brute_force.trim(value),
            brute_force.replace_noise(value, patterns),
            brute_force.replace_noise(value, patterns, " "),
            brute_force.spaced_words(value),
            brute_force.fields(value),
        )
        for value in texts
    ]


def test_trim_removes_control_characters_but_not_unicode_spaces(spark):
    assert evaluate(
        spark, text.trim_controls, ["\x00a  b \x02", "\u3000a\xa0", None]
    ) == ["a  b", "\u3000a\xa0", None]


def test_replacement_can_create_match_for_later_pattern(spark):
    assert evaluate(
        spark,
        lambda value: text.replace_patterns(value, [" ", "&[a-z]+;"]),
        ["&a mp;x"],
    ) == ["x"]
    assert evaluate(
        spark,
        lambda value: text.replace_patterns(value, ["&[a-z]+;", " "]),
        ["&a mp;x"],
    ) == ["&amp;x"]


def test_combining_patterns_preserves_regex_semantics(spark):
    patterns = [
        "(x)y",
        r"(a)\1",
        "(?i)q",
        "Z",
        r"\Q.*",
        "(?x) c d # spaced",
        "(?<n>m)",
        r"(?<n>k)\k<n>",
        "(?<=u)v",
    ]
    values = ["aa", "Q", "z", ".*", "cd", "kk", "uv", "a.k"]
    assert evaluate(
        spark, lambda value: text.replace_patterns(value, patterns), values
    ) == ["", "", "z", "", "", "", "u", "a.k"]


@pytest.mark.parametrize("template", ["<{}>", r"(<){}\1?>"])
def test_hundreds_of_patterns_apply_in_order(spark, template):
    patterns = [template.format(i) for i in range(400)]
    values = ["a<<0>399>b", "a<<399>0>b", "clean", None]
    assert evaluate(
        spark, lambda value: text.replace_patterns(value, patterns), values
    ) == ["ab", "a<0>b", "clean", None]


def test_script_runs(spark):
    values = ["2-3mm珍珠项链", "Größe été", "★", "の𠀀々"]
    assert evaluate(spark, text.script_runs, values) == [
        ["2", "3mm", "珍珠项链"],
        ["Größe", "été"],
        [],
        ["の", "𠀀々"],
    ]


@pytest.mark.parametrize("separator", ["\t", "\x01", "|", ".", "\\"])
def test_splitting_drops_only_trailing_empty_fields(spark, separator):
    record = separator.join(["", "a", "", "b ", "", ""])
    assert evaluate(spark, lambda value: split_fields(value, separator), [record]) == [
        ["", "a", "", "b "]
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("kind", "bits"), [("int", 32), ("bigint", 64)])
def test_parse_integer_accepts_only_in_range_ascii_integers(
    spark, configure, kind, bits, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    values = [
        *EDGE_CASE_IDS,
        "7\n",
        "7\x02",
        "+",
        "0" * 30 + "7",
        str(-(2**31)),
        str(-(2**63)),
        str(-(2**63) - 1),
    ]
    expected = [brute_force.integer(value, bits) for value in values]
    assert evaluate(spark, lambda value: parse_integer(value, kind), values) == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2024)
    ]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2024, 12, 31),
    ]
