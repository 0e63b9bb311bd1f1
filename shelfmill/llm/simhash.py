"""Near-duplicate text detection with SimHash and the pigeonring principle (Qin and Xiao, 2018).

Split the 64 bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a starting
segment from which the first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``. Such a chain allows
only a few combinations of differing segments. Each combination defines a bucket key over the remaining segments, so
only fingerprints that match on those become candidate pairs. Candidates are filtered by the distance budget of each
chain prefix, then verified against the full Hamming distance. There are no false negatives.

Large clusters of near-duplicates produce a few hot buckets. Fingerprints in a bucket match on the key bits, so the
same principle applies to a ring over the remaining bits. Hot buckets are split recursively until they are small or
have too few free bits to be large. This bounds the comparisons per fingerprint regardless of cluster size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from shelfmill.llm.batches import map_texts, iter_text_chunks
from shelfmill.llm.groups import UnionFind, assign_groups, assign_component_ids
from shelfmill.llm.rows import pack_and_join, document_key
from shelfmill.llm.tiles import TileBatch, compare_in_tiles
from shelfmill.operators.skew import skew_join
from shelfmill.settings import SHUFFLE_PARTITIONS
from shelfmill.sources.scratch import materialize, materialize_with_metrics

BITS = 64
MAX_DISTANCE = 8

_SEED = 42
_SAMPLED_ROWS_PER_CROWD = 64


class Ring:
    """Pigeonring filter: two fingerprints within ``max_distance`` bits satisfy at least one of its chains.

    For a distance of 4, each chain covers 6 of 9 segments with budgets 0, 0, 1, 1, 2, 2, for a total of 45 keys of
    28 or 29 bits. A ring with a smaller ``width`` operates on the ``rest`` column: the non-key bits of a hot bucket.
    """

    def __init__(self, max_distance: int, width: int = BITS):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"the distance must be 0 to {MAX_DISTANCE} bits, not {max_distance}"
            )
        num_segments = 2 * max_distance + 1
        chain_length = min(num_segments, max_distance + 2)
        segments = [
            2 ** (width * (i + 1) // num_segments) - 2 ** (width * i // num_segments)
            for i in range(num_segments)
        ]
        chains = [
            [segments[(start + step) % num_segments] for step in range(chain_length)]
            for start in range(num_segments)
        ]
        self.max_distance = max_distance
        self.budgets = [
            (step + 1) * max_distance // num_segments for step in range(chain_length)
        ]
        self.prefixes = np.array(
            [list(accumulate(chain)) for chain in chains], np.uint64
        )
        self.keys = [
            (start, sum(chain) - sum(chain[step] for step in differing))
            for start, chain in enumerate(chains)
            for differing in combinations(range(chain_length), self.budgets[-1])
            if all(
                mismatches <= self.budgets[step]
                for mismatches, step in enumerate(differing, 1)
            )
        ]
        self.open_bits = width - min(mask.bit_count() for _, mask in self.keys)
        self.column = "node" if width == BITS else "rest"

    def buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Return one row per fingerprint and bucket key, with ``key_no``, its ``mask`` and the masked ``bits``."""
        masks = ", ".join(f"{mask - (mask >> 63 << 64)}L" for _, mask in self.keys)
        # Repartition first: fingerprints are small and each explodes into many rows, so a file split would overload a task.
        repartitioned = fingerprints.repartition(
            SHUFFLE_PARTITIONS.of(fingerprints.sparkSession), "node"
        )
        keyed = repartitioned.selectExpr(
            "*", f"posexplode(array({masks})) AS (key_no, mask)"
        )
        return keyed.selectExpr("*", f"{self.column} & mask AS bits")

    def close_pairs(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within ``max_distance`` whose chain from ``starts`` meets every budget."""
        pairs = np.arange(len(differences))
        for step, budget in enumerate(self.budgets):
            pairs = pairs[
                np.bitwise_count(
                    differences[pairs] & self.prefixes[starts[pairs], step]
                )
                <= budget
            ]
        return pairs[np.bitwise_count(differences[pairs]) <= self.max_distance]

    def link(self, tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        """Yield spanning edges for a batch of tiles. Each pass compares every row with its next candidate."""
        fingerprints = tiles.rows[self.column].to_numpy()
        starts = np.array([start for start, _ in self.keys])[
            tiles.rows["key_no"].to_numpy()
        ]
        nodes, node_indices = np.unique(
            tiles.rows["node"].to_numpy(), return_inverse=True
        )
        middle, stop, diagonal = (
            np.repeat(column, tiles.stops - tiles.starts) for column in tiles[2:]
        )
        left = np.flatnonzero(np.arange(len(fingerprints)) < middle)
        right = np.where(diagonal[left], left + 1, middle[left])
        union_find = UnionFind(len(nodes))
        while (active := right < stop[left]).any():
            left, right = left[active], right[active]
            matches = self.close_pairs(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64), starts[left]
            )
            union_find.unite(node_indices[left[matches]], node_indices[right[matches]])
            right = right + 1
        yield union_find.links(nodes)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    ASCII letters are lowercased and words are joined with a single space. A text shorter than one shingle is treated
    as a single shingle. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs a word, not {shingle_words}")
    fingerprint = partial(_compute_fingerprint, shingle_words)
    return map_texts(
        text, lambda texts: pa.array(map(fingerprint, texts), pa.int64()), "bigint"
    )


def group_fingerprints(
    nodes: DataFrame,
    max_distance: int = 4,
    block_rows: int = 2048,
    crowd_rows: int = 65_536,
) -> DataFrame:
    """Assign a ``group`` to each ``node`` (a distinct fingerprint). ``nodes`` is scanned multiple times.

    Buckets larger than ``crowd_rows`` are split recursively. Like ``block_rows``, this only affects performance.
    """
    return assign_groups(
        nodes,
        _find_links(nodes.select("node"), Ring(max_distance), block_rows, crowd_rows),
    )


def find_near_duplicate_texts(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every ``(doc_id, text)`` row, including duplicates.

    The fingerprint has 16 hexadecimal digits. ``component_id`` is the smallest id reachable through fingerprints
    at most ``max_distance`` bits apart, and is null only if all those ids are null. Null and blank texts count as
    duplicates of each other. Extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    groups = assign_component_ids(group_fingerprints(nodes, max_distance)).select(
        "node", "component_id"
    )
    hex_fingerprint = lower(lpad(F.hex("node"), BITS // 4, "0"))
    return skew_join(fingerprints, groups, ["node"]).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, per :func:`find_near_duplicate_texts` group.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary one of the tied rows is kept.
    """
    fingerprints = docs.select(
        document_key().alias("key"), simhash("text", shingle_words).alias("node")
    )
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("claim"))
    )
    canonical_keys = (
        group_fingerprints(nodes, max_distance)
        .groupBy("group")
        .agg(F.min("claim")["key"].alias("key"))
    )
    canonical_docs = pack_and_join(
        docs, document_key(), materialize(canonical_keys.select("key")), "semi"
    )
    return canonical_docs.dropDuplicates(["key"]).select("row.*")


def _find_links(
    fingerprints: DataFrame, ring: Ring, block_rows: int, crowd_rows: int
) -> DataFrame:
    """Return ``(a, b)`` edges spanning each ``node`` group, per hot bucket if the input is ``(crowd, node, rest)``."""
    members = ring.buckets(fingerprints)
    bucket_cols = [
        name for name in members.columns if name in ("crowd", "key_no", "bits")
    ]

    def compare_members(rows: DataFrame) -> DataFrame:
        return compare_in_tiles(
            rows.drop("mask", "crowd_no"),
            bucket_cols,
            ring.link,
            "a bigint, b bigint",
            block_rows,
        )

    inner_ring = Ring(ring.max_distance, ring.open_bits)
    if 2**ring.open_bits <= crowd_rows or inner_ring.open_bits == ring.open_bits:
        return compare_members(members)
    sample_step = max(1, crowd_rows // _SAMPLED_ROWS_PER_CROWD)
    sizes = (
        members.filter(pmod(xxhash64("node"), lit(sample_step)) == 0)
        .groupBy(*bucket_cols)
        .count()
    )
    hot_buckets = sizes.filter(col("count") * sample_step > crowd_rows).withColumn(
        "crowd_no", monotonically_increasing_id()
    )
    hot_buckets, metrics = materialize_with_metrics(
        hot_buckets.drop("count"), count=count("*")
    )
    if not metrics["count"]:
        return compare_members(members)
    tagged = skew_join(members, hot_buckets, bucket_cols, "left")
    pack_bits = f"(packed, place) -> if(getbit(mask, place) = 1, packed, 2 * packed + getbit({ring.column}, place))"
    free_bits = expr(f"aggregate(sequence({BITS - 1}, 0), 0L, {pack_bits})")
    hot_rows = (
        tagged.filter("crowd_no IS NOT NULL")
        .select("crowd_no", "node", free_bits)
        .toDF("crowd", "node", "rest")
    )
    return compare_members(tagged.filter("crowd_no IS NULL")).union(
        _find_links(materialize(hot_rows), inner_ring, block_rows, crowd_rows)
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    bit_counts, num_shingles = 0, 0
    for chunk in iter_text_chunks(text, shingle_words - 1):
        words = chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        num_shingles = num_shingles + len(bits)
    if words and not num_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), _SEED), "big", signed=True
        )
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "big", signed=True
    )
