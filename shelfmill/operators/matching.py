"""Vectorized forward maximum matching over Arrow batches: the executor side of dictionary segmentation.

Input texts are *marked* with pairs of TABs: a Han run is enclosed in a pair, and any other word follows a pair.
Non-word characters have already been removed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TAB, _END, _SPACE = map(ord, "\t\n ")
_CODE_POINT_BITS = 21


class Trie(NamedTuple):
    """Array-backed trie rooted at node 0. ``edges[i]`` encodes the parent and character that lead to node ``i + 1``."""

    edges: np.ndarray
    ends_entry: np.ndarray

    @classmethod
    def of(cls, entries: pa.Array) -> "Trie":
        codes = _code_points(entries)
        pos = np.flatnonzero((np.roll(codes, 1) == _END) & (codes != _END))
        nodes = np.zeros_like(pos)
        num_nodes = 1
        edges = []
        terminal_flags = []
        while pos.size:
            level_edges, edge_idx = np.unique(
                nodes << _CODE_POINT_BITS | codes[pos], return_inverse=True
            )
            is_last = codes[pos + 1] == _END
            edges.append(level_edges)
            terminal_flags.append(
                np.bincount(edge_idx[is_last], minlength=len(level_edges)) > 0
            )
            pos = pos[~is_last] + 1
            nodes = edge_idx[~is_last] + num_nodes
            num_nodes = num_nodes + len(level_edges)
        return cls(
            np.concatenate([*edges, [np.iinfo(np.int64).max]]),
            np.concatenate([*terminal_flags, [False]]),
        )

    def longest_entries(self, codes: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Return the length of the longest entry starting at each position in ``pos``, and 0 elsewhere."""
        match_lengths = np.zeros(len(codes), np.int64)
        nodes = np.zeros_like(pos)
        depth = 0
        while pos.size:
            edge_keys = nodes << _CODE_POINT_BITS | codes[pos + depth]
            edge_idx = np.searchsorted(self.edges, edge_keys)
            matched = self.edges[edge_idx] == edge_keys
            pos = pos[matched]
            nodes = edge_idx[matched] + 1
            depth = depth + 1
            match_lengths[pos[self.ends_entry[nodes - 1]]] = depth
        return match_lengths


def cut(marked_texts: pa.Array, trie: Trie, unmatched_only: bool = False) -> pa.Array:
    """Segment each text into space-separated words. With ``unmatched_only``, return only the unmatched Han spans."""
    codes = _code_points(marked_texts)
    in_word = codes > _SPACE
    is_han = in_word & (np.cumsum(codes == _TAB) % 2 == 1)
    match_lengths = trie.longest_entries(codes, np.flatnonzero(is_han))

    is_word_start = _first_of_each_run(in_word)
    pos = np.flatnonzero(is_word_start & is_han)
    while pos.size:
        is_word_start[pos] = True
        pos += np.maximum(match_lengths[pos], 1)
        pos = pos[is_han[pos]]
    if unmatched_only:
        in_word = is_han & is_word_start & (match_lengths == 0)
        is_word_start = _first_of_each_run(in_word)

    output_mask = in_word | (codes == _END)
    codes = codes[output_mask]
    is_word_start = is_word_start[output_mask]
    output_codes = np.insert(
        codes, np.flatnonzero(is_word_start & (np.roll(codes, 1) != _END)), _SPACE
    )
    return pc.split_pattern(output_codes.tobytes().decode("utf-32-le"), "\n").values[
        : len(marked_texts)
    ]


def _code_points(texts: pa.Array) -> np.ndarray:
    joined = "\n".join(texts.to_numpy(zero_copy_only=False)) + "\n"
    return np.frombuffer(joined.encode("utf-32-le"), "<u4")


def _first_of_each_run(mask: np.ndarray) -> np.ndarray:
    return mask & ~np.roll(mask, 1)
