"""A small synthetic catalogue that covers a wide range of edge cases for the tests."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from shelfmill.sources.tables import SCHEMAS
from tests.support import create_arrow_table

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
HOT_SHOP = 7

WORDS = [
    "新款",
    "珍珠",
    "项链",
    "珍珠项链",
    "女装",
    "连衣裙",
    "茶",
    "绿茶",
    "茶具",
    "𠀀𠀁",
    "手机",
    "手机壳",
]
EDGE_CASE_WORDS = [None, "", " 女装", "t恤", "tea", "新款", "从未用过"]
PATTERNS = [
    "&[a-z]+;",
    "",
    "<[a-z/]+>",
    None,
    "[★♥]+",
    "-{2,}",
    r"^[0-9]\.",
    "HOT!",
    r"\t#[a-z]+",
    "[★♥]+",
    " {2,}",
]
FRAGMENTS = [
    *WORDS,
    *[
        "Tea",
        "tea",
        "Größe",
        "e\u0301",
        "ＡＢ１２",
        "2-3mm",
        "③",
        "の",
        "闺蜜",
        "饕餮",
        "々",
        "⺀",
        "Ж",
        "t恤",
    ],
    *[
        "&amp;",
        "&a&amp;mp;",
        "&AMP;",
        "<b>",
        "<&lt;b>",
        "★",
        "♥♥",
        "--",
        "HOT!",
        "1.",
        "→",
        "🎀",
        '"',
        "\\",
        "/",
    ],
    *[
        " ",
        "  ",
        "\u3000",
        "\u00a0",
        "\u200b",
        "\u2028",
        "\x0b",
        "\x0c",
        "\x1f",
        "\x02",
        "\x00",
    ],
]
EDGE_CASE_IDS = [
    "007",
    "+7",
    "-7",
    " 7",
    "7 ",
    "7.0",
    "",
    "x",
    "７",
    "2147483647",
    "2147483648",
    str(2**63 - 1),
    str(2**63),
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written with no rows."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl),
            output_dir / f"{name}.parquet",
        )


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    names = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 4))) for _ in range(150)]
    names += ["", " ", "&amp;", "闺蜜", "闺蜜茶饕餮", "珍珠项链" * 300 + "闺蜜"]
    categories = _build_categories(rng, [*names, None, "a\tb", "a\r\nb"])
    shop_ids = sorted({row[2] for row in categories} - {None})
    labels = [
        (shop_id, rng.choice(["tea", "toys", "home", None]))
        for shop_id in [*shop_ids, *shop_ids[::5], 999]
    ]
    return {
        "shop_categories": categories,
        "category_lines": _build_category_lines(rng, names),
        "category_files": _build_category_files(),
        "commodity_records": _build_commodity_records(rng),
        "text_lines": [
            (f"notes-{offset % 4}", offset, text)
            for offset, text in enumerate(
                [
                    "\ufeffa",
                    None,
                    "",
                    *(" ".join(rng.sample(names, 4)) for _ in range(80)),
                ]
            )
        ],
        "name_tallies": [
            *[
                (rng.choice([*names, None]), rng.choice([None, -3, 0, 1, 2, 9]))
                for _ in range(200)
            ],
            *[("茶", 2**31 - 1)] * 3,
            ("a\nb", 4),
        ],
        "shop_labels": labels,
        "skip_patterns": [
            (10 * i, f"p{i % 2}", regex) for i, regex in enumerate(PATTERNS)
        ][::-1],
        "segment_words": [(word,) for word in WORDS + EDGE_CASE_WORDS],
    }


def _build_categories(rng: random.Random, names: list) -> list[tuple]:
    rows = []
    for _ in range(700):
        shop_id = (
            HOT_SHOP
            if rng.random() < 0.4
            else rng.choice([None, -5, 2**40, *range(10, 30)])
        )
        category_ids = range(60 if shop_id == HOT_SHOP else 12)
        rows.append(
            (
                rng.choice(category_ids),
                rng.choice([0, 0, 0, None, 4000, 105, *category_ids]),
                shop_id,
                rng.choice(names),
            )
        )
    rows += [(1, 2, HOT_SHOP, "绿茶")] * 150
    rows += [
        (100 + depth, 99 + depth if depth else 0, 40, f"level {depth}")
        for depth in range(35)
    ]
    rows += [(200 + i, 200 + (i + 1) % 11, 41, "loop") for i in range(11)]
    rows += [(150 + i, 151 + i if i < 8 else 205, 41, "tail") for i in range(9)]
    for shop_id in range(50, 75):
        template = [
            f"{WORDS[i % len(WORDS)]} kind{i}"
            for i in range(shop_id // 4, shop_id // 4 + 10)
        ]
        rows += [
            (category_id, category_id // 3, shop_id, name)
            for category_id, name in enumerate(template, 1)
            if rng.random() < 0.93
        ]
    rng.shuffle(rows)
    return rows


def _build_category_lines(rng: random.Random, names: list[str]) -> list[tuple]:
    def generate_id(*valid_ids: int) -> str:
        return (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.08
            else str(rng.choice(valid_ids))
        )

    rows = []
    for export_index in range(24):
        exported_at = START + timedelta(
            hours=18 * (export_index // 2) * (1 + export_index // 16)
        )
        arrived_at = exported_at + timedelta(hours=rng.choice([1, 24, 25, 200]))
        lines = [
            None,
            "",
            "\t\t\t",
            "a\tb",
            "cat_id\tparent\tshop\tname",
            "1\t0\t8\t&amp;",
            "1\t0\t8\t\x02",
        ]
        for _ in range(40):
            ids = (
                generate_id(*range(15)),
                generate_id(0, 1, 2),
                generate_id(*[HOT_SHOP] * 8, *range(10, 22), 300),
            )
            suffix = rng.choice(["\x02"] * 6 + ["", "\t\t", "\textra", "\t#tag"])
            lines.append("\t".join([*ids, rng.choice(names + ["绿茶"] * 40)]) + suffix)
        rows += [
            (f"dump {export_index}", 50 * i, exported_at, arrived_at, line)
            for i, line in enumerate(lines)
        ]
    return rows + [("dump 3 again", *row[1:]) for row in rows if row[0] == "dump 3"]


def _build_category_files() -> list[tuple]:
    # Synthetic file contents that intentionally include invalid UTF-8.
    return [
        ("plain.txt", b"1\t0\t7\ta\x02\r\n1\t0\t7\ta\x02\r\n"),
        (
            "_mixed 名+%.gz",
            b"\xef\xbb\xbfa\rb\n\r\nc\xe7\x8f\n\x80\xff\n\n\xef\xbb\xbf last ",
        ),
        ("sub/empty", b""),
        ("only a mark", b"\xef\xbb\xbf"),
        ("only an end", b"\r\n"),
    ]


def _build_commodity_records(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(300):
        commodity_id = (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.2
            else str(rng.choice([1] * 10 + list(range(20))))
        )
        path = rng.choices(["", "a", "B", "茶", "a/b", "a b", "\x02", "x\ny"], k=5)
        fields = [
            commodity_id,
            *rng.choices(["", "0", "\\N"], k=59),
            *path,
            *rng.choice([[], [], [""], ["", "z"]]),
        ]
        fields[1:3] = [str(HOT_SHOP), "+010", "11", "x"][i % 4], str(i % 7)
        text = rng.choice(
            [None, "", "\x01".join(fields[:30]), *["\x01".join(fields)] * 15]
        )
        exported_at = START + timedelta(days=i % 6)
        arrived_at = exported_at + timedelta(hours=rng.randint(1, 300))
        rows.append((f"goods-{i % 6}", i % 9, exported_at, arrived_at, text))
    return rows + rows[:20]
