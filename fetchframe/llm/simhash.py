"""Near-duplicate detection with SimHash fingerprints and a Gray-order index.

Fingerprints within Hamming distance d agree on at least k of any d + k blocks of bits. Each
combination of k blocks therefore defines a bucket key, and every near-duplicate pair shares at
least one bucket. Spark partitions the buckets, a ``GrayIndex`` finds the groups within each, and
connected components merges the groups across buckets.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fetchframe.llm.components import LINKS_SCHEMA, connected_components, star_links
from fetchframe.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_results,
    flat_map_texts,
    key_columns,
    keyed_texts,
    unique_column_name,
)
from fetchframe.llm.gray_index import GrayIndex
from fetchframe.plans.joins import get_shuffle_partitions
from fetchframe.plans.lineage import release_materialized, materialize

_SEED = 42
_ROWS_PER_SHARD = 200_000
_MAX_COLLISIONS_PER_BUCKET = 64
_MAX_KEY_BLOCKS = 5


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the document's connected component, and is null only if
    every id in the component is null. Texts without words, including null texts, have fingerprint
    zero and are linked like any other.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    joined, result_col = join_results(docs, groups)
    columns = {
        "fingerprint": F.lpad(
            F.lower(F.hex(F.col(result_col)["fingerprint"])), 16, "0"
        ),
        "component_id": F.when(
            ~F.col(result_col)["first"]["no_id"], F.col(result_col)["first"]["doc"]
        ),
    }
    return joined.withColumns(columns).drop(result_col)


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each ``group_near_duplicates`` group."""
    groups = _assign_groups(docs, shingle_words, max_distance)
    join_keys = [unique_column_name(docs, name) for name in KEY]
    representatives = (
        groups.filter("first.doc = doc AND first.checksum = checksum")
        .select(*KEY)
        .toDF(*join_keys)
    )
    deduplicated = docs.withColumns(dict(zip(join_keys, key_columns()))).dropDuplicates(
        join_keys
    )
    # Use an inner join: Spark would push a semi join below the aggregate and shuffle the texts twice.
    return deduplicated.join(representatives.hint("merge"), join_keys).drop(*join_keys)


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII case is ignored. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int | None = None,
    bucket_size: int = 20_000,
) -> DataFrame:
    """Return ``LINKS_SCHEMA`` edges between distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within ``max_distance``.

    The last two arguments affect only performance. More ``key_blocks`` means smaller buckets but
    more buckets per fingerprint, so the default grows with the row count. A bucket larger than
    ``bucket_size`` is split into parts, and each pair of parts is searched as one bucket.
    """
    if not 0 <= max_distance <= 64 - _MAX_KEY_BLOCKS:
        raise ValueError(f"max_distance must be between 0 and {64 - _MAX_KEY_BLOCKS}")
    n_fingerprints = fingerprints.count()
    key_blocks = key_blocks or choose_key_block_count(n_fingerprints, max_distance)
    masks = _key_masks(max_distance + key_blocks, key_blocks)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / bucket_size).alias("n_parts")
    )
    large_buckets = materialize(part_counts.filter(F.col("n_parts") > 1))

    part_id = F.pmod(F.xxhash64("fingerprint"), F.col("n_parts"))
    other_part_ids = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1), part_id
    )
    pair_key = F.xxhash64(
        "bucket", F.least(part_id, "other"), F.greatest(part_id, "other")
    )
    rebucketed = (
        bucketed.join(large_buckets, "bucket", "left")
        .withColumn("other", F.explode_outer(other_part_ids))
        .select("fingerprint", pair_key.alias("bucket"))
    )
    n_shards = max(
        n_fingerprints * len(masks) // _ROWS_PER_SHARD,
        4 * get_shuffle_partitions(rebucketed),
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        index = GrayIndex(
            shard["fingerprint"].to_numpy().view("u8"), shard["bucket"].to_numpy()
        )
        nodes = index.fingerprints.view(np.int64)
        return star_links(nodes, nodes[index.groups(max_distance)])

    return rebucketed.groupBy(F.pmod("bucket", n_shards)).applyInArrow(
        search_shard, LINKS_SCHEMA
    )


def choose_key_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the fewest blocks per key (at least two) that keep random bucket collisions low."""
    for key_blocks in range(2, _MAX_KEY_BLOCKS):
        if n_fingerprints <= _MAX_COLLISIONS_PER_BUCKET * 2 ** (
            64 * key_blocks / (max_distance + key_blocks)
        ):
            return key_blocks
    return _MAX_KEY_BLOCKS


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return the ``fingerprint`` and group representative (``first``) for each ``KEY``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts = keyed_texts(docs, F.col("doc_id").isNull().alias("no_id"))
    schema = f"{KEY_SCHEMA}, no_id boolean, fingerprint long"
    fingerprints = materialize(
        flat_map_texts(
            texts, partial(_compute_fingerprints, shingle_words), schema
        ).distinct()
    )
    # Collapse exact duplicates into a single graph node.
    nodes = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(link_fingerprints(nodes, max_distance))
    doc_components = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    doc_components = materialize(
        doc_components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = materialize(
        doc_components.groupBy("root").agg(
            F.min(F.struct("no_id", *KEY)).alias("first")
        )
    )
    release_materialized(fingerprints, nodes, roots)
    return doc_components.join(representatives, "root").select(
        *KEY, "fingerprint", "first"
    )


def _compute_fingerprints(shingle_words: int, block: pa.RecordBatch) -> list:
    fingerprints = [simhash(text, shingle_words) for text in block["text"].to_pylist()]
    return [block["doc"], block["checksum"], block["no_id"], fingerprints]


def _key_masks(n_blocks: int, key_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``key_blocks`` out of ``n_blocks``."""
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(block_masks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()
