import math
from collections import Counter, defaultdict

import pytest

from shelfmill.plans.estimates import estimate_frequent_names, sample_by_shop
from shelfmill.queries import estimates
from shelfmill.sources.tables import read_table
from shelfmill.sources.text_files import read_lines
from tests import brute_force
from tests.support import collect_multiset, read_table_rows


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request, folders) -> str:
    return folders[request.param]


def shop_lines(data_dir: str) -> list[dict]:
    return [
        row
        for row in brute_force.accepted(read_table_rows(data_dir, "category_lines"))
        if row["shop_id"] is not None
    ]


def check_frequent_names(actual_rows: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row.value for row in actual_rows} >= {
        name for name, count in exact_counts.items() if count > total / 1000
    }
    for value, estimate, total_lines in actual_rows:
        assert (
            exact_counts[value] >= total / 2000
            and abs(estimate - exact_counts[value]) <= total / 4000
            and total_lines == total
        )


def test_frequent_names(spark, data_dir):
    exact_counts = Counter(
        row["name"]
        for row in brute_force.accepted(read_table_rows(data_dir, "category_lines"))
    )
    check_frequent_names(
        estimates.approx_frequent_names(spark, data_dir).collect(), exact_counts
    )


@pytest.mark.parametrize("partitions", [1, 9])
def test_finds_frequent_names_in_high_cardinality_data(spark, partitions):
    name_expr = "CASE WHEN id < 301 THEN 'early' WHEN id % 990 = 0 THEN 'thin' ELSE string(id) END"
    lines_df = spark.range(0, 300_000, 1, partitions).selectExpr(
        f"concat('1\\t0\\t7\\t', {name_expr}) AS line_text"
    )
    exact_counts = Counter(
        "early" if n < 301 else "thin" if n % 990 == 0 else str(n)
        for n in range(300_000)
    )
    check_frequent_names(
        estimate_frequent_names(lines_df, 0.001).collect(), exact_counts
    )


def test_distinct_counts(spark, data_dir):
    lines = shop_lines(data_dir)
    daily_counts = estimates.approx_distinct_names_and_shops(spark, data_dir).collect()
    assert {day.export_day: day.kept_lines for day in daily_counts} == Counter(
        row["exported_at"].date() for row in lines
    )
    for day in daily_counts:
        cumulative_rows = [
            row for row in lines if row["exported_at"].date() <= day.export_day
        ]
        daily_rows = [
            row
            for row in cumulative_rows
            if row["exported_at"].date() == day.export_day
        ]
        exact_counts = [
            len({row[key] for row in rows})
            for rows in (daily_rows, cumulative_rows)
            for key in ("name", "shop_id")
        ]
        assert list(day[2:]) == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_size_quantiles(spark, data_dir):
    sizes_by_shop = defaultdict(list)
    for row in read_table_rows(data_dir, "shop_categories"):
        if row["shop_id"] is not None and row["cat_name"] is not None:
            sizes_by_shop[row["shop_id"]].append(len(row["cat_name"].encode()))
    values_by_metric = {
        "name_bytes": sorted(
            size for sizes in sizes_by_shop.values() for size in sizes
        ),
        "shop_rows": sorted(map(len, sizes_by_shop.values())),
        "shop_bytes": sorted(map(sum, sizes_by_shop.values())),
    }
    quantiles = estimates.approx_document_size_quantiles(spark, data_dir).collect()
    assert len(quantiles) == (15 if sizes_by_shop else 0)
    for metric, permille, n, estimate in quantiles:
        rank = math.ceil(n * permille / 1000)
        tolerance = math.ceil(n / 2000) if permille < 1000 else 0
        assert n == len(values_by_metric[metric])
        assert (
            estimate
            in values_by_metric[metric][max(0, rank - tolerance - 1) : rank + tolerance]
        )


def test_sample_is_uniform_and_written_in_input_format(spark, data_dir, tmp_path):
    lines_by_shop = defaultdict(list)
    for row in shop_lines(data_dir):
        lines_by_shop[row["shop_id"]].append(
            (row["file_name"], row["byte_offset"], row["line_text"])
        )
    sample = estimates.sample_lines_by_shop(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()

    expected = [
        (shop_id, i + 1, len(lines))
        for shop_id, lines in lines_by_shop.items()
        for i in range(min(3, len(lines)))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected)
    assert len({row[3:] for row in sample}) == len(sample)
    bias = sum(
        (sorted(lines_by_shop[row.shop_id]).index(row[3:]) + 0.5) / row.shop_lines - 0.5
        for row in sample
    )
    assert abs(bias) <= math.sqrt(len(sample))
    assert collect_multiset(
        read_lines(spark, f"{tmp_path}/out").select("line_text")
    ) == Counter((row.line_text,) for row in sample)


def test_sample_depends_on_seed_but_not_partitioning(spark, folders):
    lines_df = read_table(spark, folders["odd"], "category_lines")
    sample = collect_multiset(sample_by_shop(lines_df, 3, seed=1))
    assert (
        sample
        == collect_multiset(sample_by_shop(lines_df.repartition(5), 3, seed=1))
        != collect_multiset(sample_by_shop(lines_df, 3, seed=2))
    )
