"""Brute-force reference implementations used to verify the library's results."""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

import regex

_SCRIPT_RUN_REGEX = regex.compile(r"(?V1)(\p{Han}+)|([[\p{L}\p{M}\p{N}]--\p{Han}]+)")


def trim(text: str) -> str:
    return text.strip("".join(map(chr, range(0x21))))


def fields(record: str, separator: str = "\t") -> list[str]:
    return record.rstrip(separator).split(separator)


def integer(text: str, bits: int) -> int | None:
    is_valid = re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def replace_noise(text: str, patterns: Sequence[str], replacement: str = "") -> str:
    for pattern in patterns:
        text = re.sub(pattern, replacement, text)
    return text


def spaced_words(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", text)


def words(text: str, dictionary: Collection[str]) -> list[str]:
    tokens = []
    for han, non_han in _SCRIPT_RUN_REGEX.findall(text):
        tokens += [non_han] if non_han else []
        while han:
            tokens.append(
                max(
                    (w for w in dictionary if w and han.startswith(w)),
                    key=len,
                    default=han[0],
                )
            )
            han = han[len(tokens[-1]) :]
    return tokens


def accepted(lines: Iterable[dict]) -> list[dict]:
    """Return the rows with exactly four fields, adding ``shop_id`` (None if invalid) and ``name``."""
    parsed_rows = ((row, fields(row["line_text"] or "")) for row in lines)
    return [
        {**row, "shop_id": integer(f[2], 32), "name": trim(f[3])}
        for row, f in parsed_rows
        if len(f) == 4
    ]


def walk(parents: Mapping[int, int | None], node: int) -> list[int]:
    """Return the node and its distinct ancestors, nearest first."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def cosine_similarity(left: Mapping, right: Mapping) -> float:
    norm = math.hypot(*left.values()) * math.hypot(*right.values())
    return (
        sum(weight * right.get(feature, 0) for feature, weight in left.items()) / norm
        if norm
        else 0.0
    )
