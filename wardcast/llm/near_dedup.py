"""Group near-duplicate documents using MinHash LSH and connected components.

1. Texts with the same shingle set collapse into one *node*, so exact duplicates add no further work.
2. Nodes whose signatures match on a band share a *bucket*.
3. Each bucket member is paired only with the bucket's representative node, its *hub*. Pairs are
   verified by signature and then by exact Jaccard similarity, and matches are merged into components.
4. Only members left outside the bucket's largest component are compared with the rest of the bucket.

Large buckets usually come from a passage shared by many unrelated texts. Instead of truncating such
a bucket, its members are re-bucketed by their rarest shingles, which loses no matches (the prefix and
position filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from wardcast.llm.components import connected_components
from wardcast.llm.frames import limit_arrow_batch_size, skew_safe_join, text_or_empty
from wardcast.llm.minhash import MinHash
from wardcast.llm.storage import Store, materialise_table, working_tables
from wardcast.llm.text import sizes_to_offsets

LARGE_BUCKET_THRESHOLD = 64
MEMBERS_PER_BLOCK = 256
MAX_FREQUENT_SHINGLES = 1 << 20

MEMBER_COLUMNS = ["bucket", "node", "size", "reach", "typicality"]


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size has
    one shingle. ``component_id`` is the smallest id in the row's connected component, and ``kept`` is
    true if that is the row's own id. Null or blank text has no shingles and matches nothing.

    Each row is evaluated on its own text even if ids are duplicated, and duplicate rows get the same
    result. Null ids sort last, so ``component_id`` is null only if the group has no other id. Other
    columns are ignored, empty input gives empty output, and texts are never truncated.
    """
    return _group(docs, minhash, large_bucket_threshold).select(
        "owner.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        col("owner.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the text hash and then by the values of
    the other columns.
    """
    groups = _group(docs, minhash, LARGE_BUCKET_THRESHOLD)
    canonical = groups.where(col("owner") == col("keeper")).groupBy("owner").count()
    keyed_rows = docs.select(_row_identity().alias("owner"), struct("*").alias("row"))
    unique_keys = canonical.where(col("count") == 1)
    duplicate_keys = canonical.where(col("count") > 1)
    key_counts = groups.groupBy("owner").count()

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return skew_safe_join(
            keyed_rows, col("owner"), keys.select("owner"), "semi", counts=key_counts
        )

    deduplicated = filter_by_keys(unique_keys)
    if not duplicate_keys.isEmpty():
        duplicates = filter_by_keys(duplicate_keys).groupBy("owner")
        deduplicated = deduplicated.unionByName(
            duplicates.agg(min_by("row", col("row").cast("string")).alias("row"))
        )
    return deduplicated.select("row.*")


def _row_identity() -> Column:
    """Build a row key that sorts the canonical row of a group first."""
    return struct(
        col("doc_id").isNull().alias("nameless"),
        col("doc_id").alias("doc_id"),
        xxhash64(text_or_empty("text")).alias("text_hash"),
    )


def _group(docs: DataFrame, minhash: MinHash, large_bucket_threshold: int) -> DataFrame:
    """Return each row's key (``owner``), shingle count (``size``) and canonical row key (``keeper``)."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        _row_identity().alias("owner"), text_or_empty("text").alias("text")
    )

    @arrow_udf("size long, digest binary, signature binary")
    def compute_sketch(text: pa.Array) -> pa.Array:
        return minhash.sketches(text)

    with working_tables(docs.sparkSession, "minhash") as store:
        with_sketch = texts.select("owner", compute_sketch("text").alias("sketch"))
        sketches = store(with_sketch.select("owner", "sketch.*"))
        nodes = store(
            sketches.groupBy("digest", "size", "signature")
            .agg(F.min("owner").alias("owner"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        non_empty_nodes = nodes.where(col("size") > 0)
        components = _find_components(
            texts, non_empty_nodes, minhash, large_bucket_threshold, store
        )

        labelled = _with_component(
            non_empty_nodes.select("node", "digest", "owner"), components
        )
        min_keys = labelled.groupBy("component").agg(F.min("owner").alias("keeper"))
        canonical_keys = skew_safe_join(
            labelled, col("component"), min_keys, spread=col("node")
        )
        canonical_keys = store(canonical_keys.select("digest", "keeper"))
        groups = skew_safe_join(
            sketches,
            col("digest"),
            canonical_keys,
            counts=nodes.select("digest", "copies"),
        )
        canonical_key = coalesce("keeper", "owner").alias("keeper")
        return materialise_table(
            groups.select("owner", "size", canonical_key), "near-duplicates"
        )


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    large_bucket_threshold: int,
    store: Store,
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(text: pa.Array) -> pa.Array:
        return minhash.shingle_sets(text)

    direct_pairs, lsh_members = _build_lsh_buckets(nodes, minhash, store)
    candidate_ids = lsh_members.select("node").union(
        direct_pairs.select(explode(array("hub", "node")))
    )
    candidates = nodes.join(candidate_ids.distinct(), "node", "semi")
    candidates = candidates.select("owner", "node", "signature")
    shingle_sets = store(
        skew_safe_join(
            texts,
            col("owner"),
            candidates,
            "inner",
            counts=nodes.select("owner", "copies"),
        )
        .dropDuplicates(["node"])
        .select("node", "signature", compute_shingles("text").alias("shingles"))
    )

    is_large = col("members") > large_bucket_threshold
    large_bucket_sets = store(
        shingle_sets.join(
            lsh_members.where(is_large).select("node").distinct(), "node", "semi"
        )
    )
    small_buckets = lsh_members.where(~is_large).select(
        "bucket",
        "node",
        "size",
        col("size").alias("reach"),
        lit(0.0).alias("typicality"),
    )
    prefix_buckets = _build_prefix_filter_buckets(
        large_bucket_sets, minhash, large_bucket_threshold, store
    )
    members = store(
        _with_hubs(store(small_buckets.unionByName(prefix_buckets)), minhash, store)
    )

    hub_pairs = (
        members.where(col("node") != col("hub"))
        .select("hub", "node")
        .union(direct_pairs)
    )
    components = connected_components(
        _verify_pairs(hub_pairs, shingle_sets, minhash, store), store
    )
    new_edges = _verify_pairs(
        _remaining_candidate_pairs(members, components, minhash, store),
        shingle_sets,
        minhash,
        store,
    )
    if new_edges.isEmpty():
        return components
    return connected_components(components.union(new_edges), store)


def _build_lsh_buckets(
    nodes: DataFrame, minhash: MinHash, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return two-member buckets as (hub, node) and larger ones as (bucket, node, size, members).

    Most shared buckets have two members. The aggregation already yields both as its min and max, so
    only larger buckets need a join.
    """
    band_bytes = 4 * minhash.rows_per_band
    band_hashes = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(minhash.bands)
    ]
    members = nodes.select(explode(array(*band_hashes)).alias("bucket"), "node", "size")
    pair_aggs = F.min("node").alias("hub"), F.max("node").alias("node")
    buckets = members.groupBy("bucket").agg(count("*").alias("members"), *pair_aggs)
    shared_buckets = store(buckets.where(col("members") > 1))
    direct_pairs = shared_buckets.where(col("members") == 2).select("hub", "node")
    bucket_sizes = store(
        shared_buckets.where(col("members") > 2).select("bucket", "members")
    )
    return direct_pairs, store(
        skew_safe_join(
            members, col("bucket"), bucket_sizes, "inner", col("node"), bucket_sizes
        )
    )


def _build_prefix_filter_buckets(
    shingle_sets: DataFrame, minhash: MinHash, large_bucket_threshold: int, store: Store
) -> DataFrame:
    """Bucket nodes by prefix shingle, so every matching pair collides on its rarest shared shingle.

    ``reach`` counts a node's shingles from that one onwards, an upper bound on the pair's overlap.
    ``typicality`` is the mean frequency of a node's shingles and is highest at a group's centre.
    Counts of frequent shingles are sent to every task, so the join for the rest has no hot keys.
    """
    shingle_sets = shingle_sets.select("node", "shingles").repartition("node")
    shingle_counts = (
        shingle_sets.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    shared_shingles = store(shingle_counts.where(col("count") > 1))
    n_occurrences = shared_shingles.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") > max(
        large_bucket_threshold, n_occurrences // MAX_FREQUENT_SHINGLES
    )
    frequent_shingles, frequent_counts = (
        c.to_numpy() for c in shared_shingles.where(is_frequent).toArrow().columns
    )

    @arrow_udf("array<long>")
    def drop_frequent_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = pd.Index(frequent_shingles)
        for batch in batches:
            shingles = batch.flatten().to_numpy()
            is_rare = index.get_indexer(shingles) < 0
            offsets = sizes_to_offsets(is_rare)[
                sizes_to_offsets(batch.value_lengths().to_numpy())
            ]
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), shingles[is_rare])

    def assign_prefix_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent_shingles)
        for batch in batches:
            rows = []
            for node, node_shingles, rare_entries in zip(*batch.columns):
                frequent_idx = index.get_indexer(node_shingles.values.to_numpy())
                shingles, counts = (
                    field.to_numpy() for field in rare_entries.values.flatten()
                )
                shingles = np.append(
                    shingles, frequent_shingles[frequent_idx[frequent_idx >= 0]]
                )
                counts = np.append(
                    counts, frequent_counts[frequent_idx[frequent_idx >= 0]]
                )
                max_overlaps = np.arange(
                    -(-minhash.percent * len(node_shingles) // 100), len(shingles) + 1
                )
                buckets = shingles[np.lexsort([shingles, -counts])][max_overlaps - 1]
                values = (
                    buckets,
                    node.as_py(),
                    len(node_shingles),
                    max_overlaps,
                    counts.sum() / len(node_shingles),
                )
                rows.append(np.broadcast_arrays(*values))
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*rows)], MEMBER_COLUMNS
            )

    rare_counts = (
        shingle_sets.select(
            "node", explode(drop_frequent_shingles("shingles")).alias("shingle")
        )
        .join(shared_shingles.where(~is_frequent), "shingle")
        .groupBy("node")
        .agg(collect_list(struct("shingle", "count")).alias("rare"))
    )
    with_counts = shingle_sets.join(rare_counts, "node", "left").withColumn(
        "rare", coalesce("rare", array())
    )
    schema = "bucket long, node long, size long, reach long, typicality double"
    return with_counts.mapInArrow(assign_prefix_buckets, schema)


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, minhash: MinHash
) -> Column:
    return 100 * overlap >= minhash.percent * (left_size + right_size - overlap)


def _with_hubs(members: DataFrame, minhash: MinHash, store: Store) -> DataFrame:
    """Add each bucket's hub to its members, dropping those that cannot match even its smallest set."""
    bucket_stats = store(
        members.groupBy("bucket").agg(
            count("*").alias("members"),
            max_by("node", struct("typicality", -col("node"))).alias("hub"),
            F.min("size").alias("smallest"),
        )
    )
    bucket_sizes = bucket_stats.select("bucket", "members")
    with_stats = skew_safe_join(
        members, col("bucket"), bucket_stats, spread=col("node"), counts=bucket_sizes
    )
    can_match = _meets_jaccard_threshold(
        col("reach"), col("size"), col("smallest"), minhash
    )
    return with_stats.where(can_match & (col("members") > 1)).drop(
        "typicality", "smallest"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _remaining_candidate_pairs(
    members: DataFrame, components: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return the pairs within each bucket that could still merge two components.

    Every such pair includes an outlier: a node outside the bucket's largest component. Buckets are
    split into blocks and only outliers are replicated to each block, so no pairs are generated
    within a large group that is already connected.
    """
    labelled = store(_with_component(members, components))
    component_counts = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    largest = max_by("component", struct("count", "component")).alias("largest")
    mixed_buckets = component_counts.agg(
        largest, F.sum("count").alias("rows"), count("*").alias("components")
    )
    mixed_buckets = store(mixed_buckets.where(col("components") > 1))
    bucket_sizes = mixed_buckets.select("bucket", "rows")
    candidates = store(
        skew_safe_join(
            labelled, col("bucket"), mixed_buckets, "inner", col("node"), bucket_sizes
        )
    )

    n_blocks = ceil(col("rows") / MEMBERS_PER_BLOCK)
    outliers = candidates.where(col("component") != col("largest"))
    replicated_outliers = outliers.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    ).alias("stray")
    salted_members = candidates.withColumn(
        "block", pmod(xxhash64("node"), n_blocks)
    ).alias("member")
    member_component = col("member.component")
    is_canonical_order = (member_component == col("member.largest")) | (
        member_component < col("stray.component")
    )
    max_overlap = least("stray.reach", "member.reach")
    can_match = _meets_jaccard_threshold(
        max_overlap, col("stray.size"), col("member.size"), minhash
    )
    pairs = replicated_outliers.join(salted_members, ["bucket", "block"]).where(
        is_canonical_order & can_match
    )
    return pairs.select(col("stray.node").alias("hub"), "member.node")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Filter (hub, node) pairs by signature agreement and then by exact Jaccard similarity."""

    @arrow_udf("boolean")
    def signatures_agree(left: pa.Array, right: pa.Array) -> pa.Array:
        return minhash.signatures_agree(left, right)

    @arrow_udf("boolean")
    def shingle_sets_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return minhash.sets_link(left, right)

    pairs = store(pairs.distinct())
    for column, predicate in (
        ("signature", signatures_agree),
        ("shingles", shingle_sets_match),
    ):
        if pairs.isEmpty():
            break
        hub_values = shingle_sets.select("node", col(column).alias("of_hub"))
        with_node_values = pairs.join(shingle_sets.select("node", column), "node")
        hub_degrees = pairs.groupBy("hub").count()
        joined = skew_safe_join(
            with_node_values, col("hub"), hub_values, "inner", col("node"), hub_degrees
        )
        pairs = store(joined.where(predicate(column, "of_hub")).select("hub", "node"))
    return pairs
