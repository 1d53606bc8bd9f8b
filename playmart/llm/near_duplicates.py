"""Cluster near-duplicate documents using fast similarity sketches, LSH and exact verification.

Documents whose sketches match in a band share a *bucket* and are candidates. The pairs in a bucket
are never enumerated, since a skewed bucket may hold a third of the corpus:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is assigned the most central node in its buckets as its leader. Leaders are compared
   with their followers in tiles of bounded size, connecting large duplicate groups in linear time.
3. A node that still shares a bucket with another cluster is compared against that cluster's tiles.
   Only nodes of the smaller cluster are sent. After this, every candidate pair has been compared,
   connected, or pruned by an exact bound.
4. Edges between tiles are resolved into connected components.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from playmart.llm.columns import document_key, unique_column_name
from playmart.llm.minhash import MISS_PROBABILITY, bands_needed
from playmart.llm.sketching import band_keys, compute_similarity_sketches
from playmart.llm.tasks import apply_text_udf
from playmart.llm.tiles import TILE_SHINGLES, Comparison, meet
from playmart.llm.visits import find_required_visits
from playmart.llm.words import SHINGLE_WORDS
from playmart.operators.graph import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.vectors import as_lists
from playmart.session import delete_spill_files, spill

MIN_SIMILARITY = 0.8

# Use the longest bands in which a pair at the threshold collides with at least this probability.
_BAND_AGREEMENT = 0.25
_MAX_BINS_PER_BAND = 16


def near_duplicate_classes(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = MISS_PROBABILITY,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lowercased. A document is
    represented by its distinct shingles, or by one shingle of all its words if it has fewer than
    ``shingle_words``. Two documents are linked if the Jaccard similarity of their full sets is at
    least ``min_similarity``; LSH misses a pair exactly at the threshold with probability
    ``miss_chance``. ``component_id`` is the smallest ID in the connected component, and that
    document is the one kept.

    Null texts and texts without words have no shingles or links. Duplicate rows are preserved and
    get identical results. Rows with the same ID but different texts are evaluated separately, and
    ``component_id`` is null only if every ID in the cluster is null. Empty input yields empty
    output. No other columns are read.
    """
    clusters = _cluster_documents(
        docs,
        _build_comparison(min_similarity, shingle_words, tile_shingles),
        miss_chance,
    )
    return clusters.selectExpr(
        "key.doc_id",
        "n_shingles",
        "component_id",
        "key.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the original rows that ``near_duplicate_classes`` marks as ``kept``, deduplicated."""
    clusters = _cluster_documents(
        docs,
        _build_comparison(min_similarity, shingle_words, TILE_SHINGLES),
        MISS_PROBABILITY,
    )
    key_col = unique_column_name(docs, "key")
    duplicate_keys = spill(
        clusters.groupBy(col("key").alias(key_col))
        .agg(expr("count_if(key.doc_id <=> component_id) AS kept_rows"))
        .where("kept_rows <> 1")
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    exact_duplicate_keys = duplicate_keys.where("kept_rows > 1")
    deduplicated = keyed_docs.join(duplicate_keys, key_col, "left_anti")
    if not exact_duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(exact_duplicate_keys, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _build_comparison(
    min_similarity: float, shingle_words: int, tile_shingles: int
) -> Comparison:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return Comparison(
        Fraction(min_similarity).limit_denominator(), shingle_words, tile_shingles
    )


def _cluster_documents(
    docs: DataFrame, comparison: Comparison, miss_chance: float
) -> DataFrame:
    """Cluster documents and return each row's ``key``, ``n_shingles`` and ``component_id``."""
    sketches = spill(_sketch_documents(docs, comparison, miss_chance))
    nodes = spill(
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            expr("min(key.doc_id) AS first_id"),
            expr("any_value(key) AS key"),
            expr("any_value(buckets) AS buckets"),
            expr("count(*) AS copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components, n_nodes = _find_components(docs, nodes, comparison)
    clustered_nodes = spill(
        lookup_join(nodes, components, "node", "left", at_most=n_nodes)
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "first_id", "nvl(component, node) AS component")
    )
    delete_spill_files(nodes)
    component_ids = clustered_nodes.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    n_nodes = clustered_nodes.count()
    digest_lookup = lookup_join(
        clustered_nodes, component_ids, "component", at_most=n_nodes
    ).select("digest", "component_id")
    # Texts without words have a null digest. Substitute the document key to avoid join skew.
    salted_sketches = sketches.withColumn(
        "digest", expr("nvl(digest, binary(string(key)))")
    )
    return lookup_join(
        salted_sketches, digest_lookup, "digest", "left", at_most=n_nodes
    ).selectExpr("key", "n_shingles", "nvl(component_id, key.doc_id) AS component_id")


def choose_band_layout(
    min_similarity: float, miss_chance: float = MISS_PROBABILITY
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of bins per band."""
    band_sizes = range(2, _MAX_BINS_PER_BAND + 1)
    band_size = max(
        (n for n in band_sizes if min_similarity**n >= _BAND_AGREEMENT), default=1
    )
    return bands_needed(min_similarity**band_size, miss_chance), band_size


def _sketch_documents(
    docs: DataFrame, comparison: Comparison, miss_chance: float
) -> DataFrame:
    bands, band_size = choose_band_layout(float(comparison.similarity), miss_chance)
    sketch = apply_text_udf(
        partial(
            _sketch_texts, comparison=comparison, bands=bands, bins=bands * band_size
        ),
        "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>",
    )
    return docs.select(document_key().alias("key"), sketch.alias("s")).select(
        "key", "s.*"
    )


def _sketch_texts(
    texts: pa.Array, comparison: Comparison, bands: int, bins: int
) -> pa.StructArray:
    shingle_sets = comparison.sets(texts)
    rows = map(shingle_sets.row, range(len(shingle_sets)))
    digests = pa.array(
        [xxhash.xxh128_digest(r) if len(r) else None for r in rows], pa.binary()
    )
    buckets = as_lists(
        band_keys(compute_similarity_sketches(shingle_sets, bins), bands)
    )
    return pa.StructArray.from_arrays(
        [shingle_sets.lengths, digests, buckets], ["n_shingles", "digest", "buckets"]
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, comparison: Comparison
) -> tuple[DataFrame, int]:
    """Return the ``component`` of each ``node`` that shares a bucket, and the count of such nodes."""
    members = _find_shared_buckets(nodes)
    leaders = spill(_assign_leaders(members))
    n_nodes = leaders.count()
    followers = lookup_join(nodes, leaders, "node", at_most=n_nodes)
    keyed_docs = docs.select(document_key().alias("key"), "text")
    candidate_docs = lookup_join(keyed_docs, followers, "key", at_most=n_nodes)
    texts = spill(candidate_docs.select("node", "leader", "n_shingles", "text"))
    if texts.count() > n_nodes:
        texts = spill(texts.distinct())

    targets = leaders.selectExpr(
        "leader AS meeting", "leader AS node", "leader AS label"
    ).distinct()
    probes = texts.selectExpr(
        "leader AS meeting", "node", "node AS label", "n_shingles"
    )
    assignments = meet(targets, probes, texts, comparison, n_nodes).where("is_guest")
    assignments = assignments.selectExpr(
        "node", "tile", "n_shingles", "joined AS label"
    )
    # A leader that matches its own leader links its followers' cluster to that leader's cluster.
    edges = lookup_join(
        assignments, leaders.selectExpr("leader AS node"), "node", "left_semi", n_nodes
    )
    edges = edges.selectExpr("node AS src", "label AS dst")

    cross_probes = find_required_visits(
        members, assignments, texts, comparison, n_nodes
    )
    if not cross_probes.isEmpty():
        tile_members = assignments.withColumnRenamed("tile", "meeting")
        probed_tiles = cross_probes.select("meeting").distinct()
        targets = lookup_join(
            tile_members, probed_tiles, "meeting", "left_semi", n_nodes
        )
        edges = edges.union(
            meet(targets, cross_probes, texts, comparison, n_nodes).select(
                "label", "joined"
            )
        )
    delete_spill_files(members, texts, cross_probes)
    components = connected_components(edges, n_nodes).withColumnRenamed("node", "label")
    labelled_nodes = lookup_join(
        assignments, components, "label", "left", at_most=n_nodes
    )
    return (
        labelled_nodes.selectExpr("node", "nvl(component, label) AS component"),
        n_nodes,
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket size as ``count``."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = spill(members.groupBy("bucket").count().where("count > 1"))
    return spill(
        lookup_join(members, shared_buckets, "bucket", at_most=shared_buckets.count())
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Assign each node a ``leader``: the node in its buckets with the largest total bucket size."""
    n_members = members.count()
    centrality = members.groupBy("node").agg(expr("sum(count) AS company"))
    bucket_leaders = (
        lookup_join(members, centrality, "node", at_most=n_members)
        .groupBy("bucket")
        .agg(expr("max(struct(company, node)) AS best"))
    )
    candidate_leaders = lookup_join(
        members, bucket_leaders, "bucket", at_most=n_members
    )
    return candidate_leaders.groupBy("node").agg(expr("max(best).node AS leader"))
