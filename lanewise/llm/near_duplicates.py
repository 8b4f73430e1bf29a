"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Sketch each document as its k smallest shingle hashes under a single hash function. Documents with identical
   shingle sets collapse into one node, so exact duplicates add no further work.
2. Build an inverted index over sketch values to find overlapping sketches. Similar sketches overlap so much that
   each node is indexed only by its rarest values (prefix filtering), which keeps boilerplate out of the index.
3. Within each posting list, discard chance overlaps using the union-sketch Jaccard estimate. The remaining nodes
   form candidate buckets (the `cell` column). A list that is too long to filter becomes a bucket as is.
4. Verify each bucket with exact Jaccard similarity on the full sets, in tiles of bounded size. Each tile emits
   a spanning forest rather than all matching pairs, and connected components merges the forests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pairs_within_lists,
    slice_by_weight,
    run_offsets,
    label_connected_components,
)
from lanewise.llm.columns import (
    add_arrow_columns,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
)
from lanewise.llm.overlap_bounds import within_reach
from lanewise.llm.shingles import (
    intersection_sizes,
    build_shingle_sets,
    estimate_jaccard,
)
from lanewise.operators.components import connected_components
from lanewise.operators.hot_keys import join_summary
from lanewise.operators.lookups import broadcast_if_small
from lanewise.operators.ranking import first_per_key
from lanewise.workspace import store, store_with_metrics

ESTIMATES_PER_STEP = 1 << 14
LOOKUP_BYTES = 16 << 20

# If a text would be replicated to more tiles than this, it is cheaper to prefilter it with `within_reach`.
LARGE_BUCKET_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and task size limits for near-duplicate detection.

    Documents match if their sets of `shingle_words` consecutive words have a Jaccard similarity of at least
    `threshold`. Sketches of `sketch_size` values prune a pair only if its estimate is `margin` standard deviations
    too low; the default false negative rate is about one in a million for pairs exactly at the threshold.

    The other fields only limit the work per task. Posting lists of up to `list_nodes` nodes are filtered by
    estimate, and a tile is two blocks of about `block_nodes` documents or `block_bytes` of text, whichever is less.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    margin: float = 5.0
    list_nodes: int = 128
    block_nodes: int = 512
    block_bytes: int = 2 << 20

    @property
    def slack(self) -> float:
        """The amount by which a Jaccard estimate may fall below the threshold."""
        return self.margin * math.sqrt(
            self.threshold * (1 - self.threshold) / self.sketch_size
        )

    def least_overlap(self, n_shingles: Column) -> Column:
        """Return the minimum number of sketch values that a set of this size shares with any similar set.

        The sketch of a small set covers most of the set, so its sampling error is lower.
        """
        unsampled_fraction = F.greatest(
            F.lit(0.0), 1 - self.sketch_size * self.threshold / n_shingles
        )
        expected = self.threshold * F.least(n_shingles, F.lit(self.sketch_size))
        return F.greatest(
            F.lit(1),
            F.ceil(
                expected
                - self.slack * self.sketch_size * F.sqrt(unsampled_fraction)
                - 1e-9
            ),
        )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute `(doc_id, key, n_bytes, n_shingles, set_hash, sketch)` for each row."""

    def sketch_batch(texts: pa.Array) -> tuple:
        shingle_sets = build_shingle_sets(texts, config.shingle_words)
        bottom_k = [hashes[: config.sketch_size] for hashes in shingle_sets]
        sketches = pa.ListArray.from_arrays(
            lengths_to_offsets([len(hashes) for hashes in bottom_k]),
            np.concatenate(bottom_k),
        )
        return (
            [len(hashes) for hashes in shingle_sets],
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            sketches,
        )

    keyed_docs = docs.select(
        "doc_id",
        row_key().alias("key"),
        F.octet_length("text").alias("n_bytes"),
        "text",
    )
    schema = "n_shingles long, set_hash binary, sketch array<long>"
    return add_arrow_columns(keyed_docs, [F.col("text")], sketch_batch, schema).drop(
        "text"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with a unique id, its `first` document and its number of `copies`."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "key", "n_bytes")
    )
    set_attributes = (
        F.any_value(name).alias(name) for name in ("n_shingles", "sketch")
    )
    distinct_sets = sketches.groupBy("set_hash").agg(
        first_doc.alias("first"), F.count("*").alias("copies"), *set_attributes
    )
    return store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))


def _build_index_entries(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `(node, sketch, lists)` with the posting lists `(holders, list, leader)` that index each node.

    Uses prefix filtering: with values sorted by frequency (`holders`), two sketches that share `least_overlap`
    values must share one before the last `least_overlap - 1` of either. Values unique to one node sort first and
    need no list. A list's id is a hash of its nodes, so values shared by the same documents collapse into one list.
    """
    postings = nodes.select("node", F.explode("sketch").alias("value"))
    posting_lists = postings.groupBy("value").agg(
        F.count("*").alias("holders"),
        F.xxhash64(F.count("*"), F.min("node"), F.bit_xor(F.hash("node"))).alias(
            "list"
        ),
        F.when(F.count("*") > config.list_nodes, F.min("node")).alias("leader"),
    )
    shared_lists = posting_lists.filter("holders > 1")
    lists_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "list", "leader"))
    )
    # A node's values are spread across all partitions, so map-side aggregation would only increase the shuffle size.
    by_node = join_summary(
        postings, shared_lists, "value", "holders", ["node"]
    ).repartition("node")
    ranked = by_node.groupBy("node").agg(lists_by_frequency.alias("lists"))

    prefix_length = F.greatest(
        F.size("lists") - config.least_overlap(F.col("n_shingles")) + 1, F.lit(0)
    )
    # Casting to 32-bit floats halves the size and preserves sort order, which is all the estimate needs.
    sketch = F.col("sketch").cast("array<float>")
    prefix_lists = F.array_distinct(F.slice("lists", 1, prefix_length.cast("int")))
    entries = ranked.join(nodes, "node").select(
        "node", sketch, prefix_lists.alias("lists")
    )
    return store(entries.filter(F.size("lists") > 0))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans batches, yielding each batch with its group offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = run_offsets(batch[key].to_numpy())
        yield batch[: offsets[-2]], offsets[:-1]
        pending = [batch[offsets[-2] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), key).sortWithinPartitions(
        key, "node"
    )


def _build_candidate_buckets(entries: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `(cell, node)` bucket assignments such that any two similar nodes share a bucket.

    A bucket's id is its smallest node id, so posting lists that group the same documents collapse into one bucket.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_group(batches, "list"):
            sketch_offsets = lengths_to_offsets(
                batch["sketch"].value_lengths().to_numpy()
            )
            sketches = np.full(
                (len(batch), config.sketch_size), np.inf, dtype=np.float32
            )
            rows = parent_indices(sketch_offsets)
            sketches[rows, np.arange(len(rows)) - sketch_offsets[rows]] = batch[
                "sketch"
            ].flatten()
            for chunk in slice_by_weight(np.diff(offsets) ** 2, 2 * ESTIMATES_PER_STEP):
                left, right = pairs_within_lists(offsets[chunk.start : chunk.stop + 1])
                is_candidate = (
                    estimate_jaccard(sketches[left], sketches[right])
                    >= config.threshold - config.slack
                )
                roots = label_connected_components(
                    len(batch), left[is_candidate], right[is_candidate]
                )
                members = np.union1d(left[is_candidate], right[is_candidate])
                yield pa.record_batch(
                    {
                        "cell": batch["node"].take(roots[members]),
                        "node": batch["node"].take(members),
                    }
                )

    postings = entries.select("node", "sketch", F.inline("lists"))
    short_lists = _repartition_and_sort(
        postings.filter("leader is null").select("list", "node", "sketch"), "list"
    )
    long_lists = postings.filter("leader is not null").select(
        F.col("leader").alias("cell"), "node"
    )
    return (
        short_lists.mapInArrow(find_candidates, "cell long, node long")
        .union(long_lists)
        .distinct()
    )


def _find_verified_edges(
    tile_assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(src, dst)` edges of a spanning forest of each tile's similar pairs, given `(tile, node)` rows."""
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_group(batches, "tile"):
            roots = np.arange(len(batch))
            for start, end in zip(offsets, offsets[1:]):
                shingle_sets = build_shingle_sets(
                    batch["text"][start:end], config.shingle_words
                )
                sizes = np.array([len(hashes) for hashes in shingle_sets])
                overlaps = intersection_sizes(shingle_sets)
                is_similar = threshold.denominator * overlaps >= threshold.numerator * (
                    sizes[:, None] + sizes - overlaps
                )
                roots[start:end] = start + label_connected_components(
                    end - start, *np.nonzero(is_similar)
                )
            edges = pa.record_batch(
                {"src": batch["node"].take(roots), "dst": batch["node"]}
            )
            yield edges.filter(roots != np.arange(len(batch)))

    return _repartition_and_sort(
        tile_assignments.join(texts, "node"), "tile"
    ).mapInArrow(verify_tiles, "src long, dst long")


def _assign_tiles(members: DataFrame, tiles: Column) -> DataFrame:
    """Explode each member's `tiles` into `(tile, node)` rows. A tile hash collision only adds comparisons."""
    exploded = members.select("cell", "node", F.explode(tiles).alias("place"))
    return exploded.select(F.xxhash64("cell", "place").alias("tile"), "node")


def _block_index(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), n_blocks)


def _assign_adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the next. This covers all pairs in a small bucket and takes linear time in a large one."""
    block = _block_index("blocks")
    last_tile = F.greatest(F.col("blocks") - 2, F.lit(0))
    return _assign_tiles(
        members, F.sequence(F.greatest(block - 1, F.lit(0)), F.least(block, last_tile))
    )


def _compute_bucket_layout(labeled_members: DataFrame) -> DataFrame:
    """Compute each bucket's `largest` component and the block counts for the nodes inside and outside it."""
    component_sizes = labeled_members.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("nodes")
    )
    return component_sizes.groupBy("cell").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        F.ceil(F.max("weight")).alias("inner_blocks"),
        F.sum("nodes").alias("nodes"),
    )


def _filter_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Label members with their current `component`, pruning those in large buckets that cannot gain a new edge."""
    labeled_members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labeled_members = store(
        labeled_members.select("cell", "node", "weight", "component")
    )
    large_buckets = (
        _compute_bucket_layout(labeled_members)
        .filter(F.col("outer_blocks") > LARGE_BUCKET_BLOCKS)
        .select("cell", "nodes")
    )
    if large_buckets.isEmpty():
        return labeled_members
    joined = join_summary(
        labeled_members, large_buckets, "cell", "nodes", ["node"], "left"
    )
    small_bucket_members, large_bucket_members = (
        joined.filter(predicate("nodes")).drop("nodes")
        for predicate in (F.isnull, F.isnotnull)
    )
    return store(
        small_bucket_members.unionByName(
            within_reach(
                large_bucket_members, texts, config.shingle_words, config.threshold
            )
        )
    )


def _assign_remaining_tiles(labeled_members: DataFrame) -> DataFrame:
    """Assign tiles that compare each node outside its bucket's largest component with the rest of the bucket.

    Nodes in the largest component are already connected, so a large group of near duplicates adds no further work.
    """
    unresolved = join_summary(
        labeled_members,
        _compute_bucket_layout(labeled_members).filter("outer_blocks > 0"),
        "cell",
        "nodes",
        ["node"],
    )
    in_largest = F.col("component") == F.col("largest")
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    block = F.when(in_largest, outer_blocks + _block_index(inner_blocks)).otherwise(
        _block_index(outer_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    return _assign_tiles(
        unresolved,
        F.transform(paired_blocks, lambda other: F.sort_array(F.array(block, other))),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for nodes that are similar to at least one other node."""
    weight = F.greatest(
        F.col("first.n_bytes") / config.block_bytes, F.lit(1 / config.block_nodes)
    )
    buckets = _build_candidate_buckets(_build_index_entries(nodes, config), config)
    buckets = store(
        buckets.join(
            nodes.select(
                "node", "first.key", F.least(weight, F.lit(1)).alias("weight")
            ),
            "node",
        )
    )
    bucket_sizes = buckets.groupBy("cell").agg(
        F.count("*").alias("nodes"), F.ceil(F.sum("weight")).alias("blocks")
    )
    members = join_summary(
        buckets, bucket_sizes.filter("nodes > 1"), "cell", "nodes", ["node"]
    )
    members, metrics = store_with_metrics(
        members, in_large_cells=F.count_if(F.col("blocks") > 2)
    )

    candidate_keys = broadcast_if_small(
        members.select("key", "node").distinct(), LOOKUP_BYTES
    )
    texts = store(
        docs.select(row_key().alias("key"), "text")
        .join(candidate_keys, "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    components = connected_components(
        _find_verified_edges(_assign_adjacent_block_tiles(members), texts, config)
    )
    if not metrics["in_large_cells"]:
        return components
    unresolved = _filter_unresolved_members(
        members.filter("blocks > 2"), components, texts, config
    )
    remaining_edges = _find_verified_edges(
        _assign_remaining_tiles(unresolved), texts, config
    )
    return connected_components(remaining_edges.union(components))


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `(doc_id, key, n_shingles, head)` for each row, where `head` is its group's canonical (first) document."""
    sketches = store(_compute_sketches(docs, config))
    nodes = _build_nodes(sketches)
    matched_nodes = store(
        _find_components(docs, nodes, config).join(
            nodes.select("node", "first"), "node"
        )
    )
    canonical_by_component = matched_nodes.groupBy("component").agg(
        F.min("first").alias("head"), F.count("*").alias("nodes")
    )
    canonical_by_node = join_summary(
        matched_nodes, canonical_by_component, "component", "nodes", ["node"]
    ).select("node", "head")
    duplicate_sets = nodes.join(canonical_by_node, "node", "left").filter(
        "copies > 1 or head is not null"
    )
    canonical_doc = F.when(
        F.col("n_shingles") > 0,
        F.coalesce("head", "first").dropFields("lacks_id", "n_bytes"),
    )
    duplicate_sets = duplicate_sets.select(
        "set_hash", "copies", canonical_doc.alias("head")
    )
    joined = join_summary(
        sketches.drop("sketch"), duplicate_sets, "set_hash", "copies", ["key"], "left"
    )
    return joined.select(
        "doc_id",
        "key",
        "n_shingles",
        F.coalesce("head", F.struct("doc_id", "key")).alias("head"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each `(doc_id, text)` row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals `doc_id`.
    Words are split on ASCII whitespace, and A-Z is case-insensitive. Null or blank texts never match. Rows that
    share an id are separate documents, and null ids sort last.
    """
    groups = _assign_duplicate_groups(docs, config).select(
        "doc_id", "n_shingles", F.col("head.doc_id").alias("component_id")
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, deduplicating identical rows."""
    key = unique_column_name(docs, "key")
    row_struct = F.struct("*").alias("row")
    canonical_keys = (
        _assign_duplicate_groups(docs, config)
        .filter("key = head.key")
        .select(F.col("key").alias(key))
    )
    canonical_docs = docs.select(row_key().alias(key), row_struct).join(
        canonical_keys, key, "semi"
    )
    return first_per_key(
        canonical_docs, [key], [F.col("row.doc_id").asc_nulls_last()]
    ).select("row.*")
