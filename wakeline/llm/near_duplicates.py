"""Cluster near-duplicates using weighted MinHash over TF-IDF word shingles.

1. Remove exact duplicates, keeping the first of each group as its representative.
2. Count document frequencies over all distinct texts. Skip texts with too little weight on shared
   shingles, since they cannot reach the similarity threshold with any other text.
3. Sketch the remaining texts with and without IDF, and hash each band to an LSH bucket.
4. Compare each bucket member with the leader, the bucket's most representative member. This
   resolves a large group of near-duplicates in linear time.
5. If a bucket still spans several clusters, compare the members outside its largest cluster with
   all members. No connection within a bucket is missed, and bucket size is not capped.

Comparisons are exact. They run in tiles of bounded size and emit only edges that merge clusters.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import (
    lengths_to_bounds,
    segment_hashes,
    window_hashes,
    window_starts,
)
from wakeline.llm.blocks import Blocks, Features, is_duplicate, read_totals
from wakeline.llm.corpus import (
    find_exact_duplicates,
    stored,
    select_texts,
    join_group_summary,
)
from wakeline.llm.weighted_minhash import WeightedSets, compute_weighted_minhash
from wakeline.llm.words import Words
from wakeline.operators.components import find_connected_components
from wakeline.settings import Setting

# Number of documents on each side of a comparison tile.
DOCUMENTS_PER_TILE = Setting("spark.wakeline.llm.tileDocuments", 192)

_SKETCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("totals", pa.list_(pa.float64())),
        ("shared_share", pa.float64()),
        ("shingles", pa.binary()),
        ("weights", pa.binary()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A shingle's weight is ``(1 + ln tf) * (1 + ln((1 + n) / (1 + df)))`` over ``n`` distinct texts,
    so duplicates match despite different boilerplate. However, the more duplicates a text has, the
    more IDF downweights their shared content relative to their edits. Texts therefore also match if
    they reach the threshold on the TF term alone, which is independent of other documents.

    With the default bands, a pair exactly at the threshold has a 1 in 20,000 false negative rate.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for each row.

    A cluster is a connected component of near-duplicates. Its ``class_id`` is its smallest document
    id; all other members are duplicates. Case and punctuation are ignored. A text shorter than a
    shingle counts as one shingle. Texts without words match only exact duplicates, with null
    treated as empty. Rows with the same id count as one document. Rows with a null id have no
    cluster and are never marked as duplicates.
    """
    texts = select_texts(docs)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    exact_duplicates = find_exact_duplicates(texts_with_id)
    sketches = stored(_compute_sketches(texts_with_id, exact_duplicates, similarity))
    members = sketches.selectExpr(
        "doc_id", "shared_share", "explode(buckets) AS bucket"
    )

    def find_roots(groups: DataFrame) -> DataFrame:
        return find_connected_components(
            _find_similarity_edges(groups, sketches, similarity.threshold),
            "one",
            "other",
        )

    leader_roots = find_roots(_group_by_leader(members))
    labeled_members = _relabel(
        members.selectExpr("bucket", "doc_id", "doc_id AS label"), leader_roots
    )
    remaining_roots = find_roots(_find_unresolved_buckets(labeled_members))

    clusters = texts.selectExpr("doc_id", "doc_id AS label")
    exact_roots = exact_duplicates.groupBy(F.expr("doc_id AS node")).agg(
        F.expr("min(first_id) AS root")
    )
    for roots in (exact_roots, leader_roots, remaining_roots):
        clusters = _relabel(clusters, roots)
    return clusters.selectExpr(
        "doc_id", "label AS class_id", "NOT (doc_id <=> label) AS is_duplicate"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    Among rows with the same id, keep the one whose text sorts first. All null-id rows are kept.
    """
    duplicates = cluster_near_duplicates(docs, similarity).where("is_duplicate")
    rows = docs.select("doc_id", F.struct("*").alias("row")).where("doc_id IS NOT NULL")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    first_rows = rows.withColumn("place", row_number).where("place = 1")
    deduplicated = first_rows.join(
        stored(duplicates.select("doc_id")), "doc_id", "anti"
    ).select("row.*")
    return deduplicated.union(docs.where("doc_id IS NULL"))


def _extract_shingles(
    block: pa.Table, exact_duplicates: pa.Table, width: int
) -> tuple[pa.Table, Features]:
    """Return the representative rows of distinct texts, and their shingles."""
    first_index = pc.index_in(block["text"], block["text"].combine_chunks()).to_numpy()
    rows = block.filter(
        (first_index == np.arange(len(block))) & ~is_duplicate(block, exact_duplicates)
    )
    words = Words.of(rows)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    starts, doc_indices = window_starts(lengths_to_bounds(lengths + padding), width)
    return rows, Features(window_hashes(padded, width)[starts], doc_indices)


def _compute_sketches(
    texts: DataFrame, exact_duplicates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    blocks = Blocks(texts)
    n_distinct_texts = blocks.rows - exact_duplicates.count()

    def count_doc_frequencies(
        block: pa.Table, exact_duplicates: pa.Table
    ) -> list[np.ndarray]:
        shingles = _extract_shingles(block, exact_duplicates, similarity.shingle_words)[
            1
        ]
        return [shingles.keys, shingles.count(shingles.first_in_doc())]

    def sketch_block(
        block: pa.Table, exact_duplicates: pa.Table, totals: pa.Table
    ) -> pa.Table:
        rows, shingles = _extract_shingles(
            block, exact_duplicates, similarity.shingle_words
        )
        is_first = shingles.first_in_doc()
        keys = shingles.keys[shingles.index[is_first]]
        doc_frequency = read_totals(totals, 1)[0][shingles.index[is_first]]
        idf = 1 + np.log((1 + n_distinct_texts) / (1 + doc_frequency))
        tf = 1 + np.log(shingles.count_in_doc()[is_first])
        weights = np.stack([tf * idf, tf], axis=1, dtype=np.float32)
        split_indices = np.searchsorted(
            shingles.docs[is_first], np.arange(1, len(rows))
        )
        by_doc = [
            np.split(column, split_indices)
            for column in (keys, weights, doc_frequency > 1)
        ]
        sketches = map(
            partial(_build_sketch, similarity), rows["doc_id"].to_pylist(), *by_doc
        )
        return pa.Table.from_pylist([row for row in sketches if row], _SKETCH_SCHEMA)

    totals = blocks.totals(count_doc_frequencies, exact_duplicates)
    return blocks.apply(
        sketch_block,
        from_arrow_schema(_SKETCH_SCHEMA).toDDL(),
        exact_duplicates,
        totals,
    )


def _build_sketch(
    similarity: SimilaritySettings,
    doc_id: int,
    keys: np.ndarray,
    weights: np.ndarray,
    shared: np.ndarray,
) -> dict | None:
    """Sketch each weighting (column of ``weights``) that can yield a match, or return None."""
    if not shared.any():
        return None
    totals = weights.sum(axis=0, dtype=np.float64)
    shared_fractions = weights[shared].sum(axis=0, dtype=np.float64) / totals
    eligible_weights = weights.T[shared_fractions >= similarity.threshold]
    if not len(eligible_weights):
        return None
    n_samples = similarity.bands * similarity.samples_per_band
    samples = np.concatenate(
        [
            compute_weighted_minhash(keys, column, n_samples)
            for column in eligible_weights
        ]
    )
    buckets = segment_hashes(
        samples, np.arange(0, len(samples), similarity.samples_per_band)
    )
    return {
        "doc_id": doc_id,
        "totals": totals,
        "shared_share": shared_fractions.min(),
        "shingles": keys[shared].tobytes(),
        "weights": weights[shared].tobytes(),
        "buckets": np.unique(buckets).view(np.int64),
    }


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Build one group per leader, containing the members of all buckets it leads.

    The leader has the lowest fraction of unique content, as the source of many edited copies would.
    """
    leaders = members.groupBy("bucket").agg(
        F.expr("min(struct(-shared_share, doc_id)).doc_id AS leader")
    )
    followers = join_group_summary(members, leaders, "bucket").where("doc_id != leader")
    group_members = followers.selectExpr(
        "leader AS group", "stack(2, leader, true, doc_id, false) AS (doc_id, is_probe)"
    )
    return group_members.distinct().withColumn("label", F.col("doc_id"))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Build one group per bucket spanning several clusters, deduplicating identical buckets."""
    cluster_stats = members.groupBy("bucket", "label").agg(
        F.expr("count(*) AS size"),
        F.expr("sum(CAST(xxhash64(doc_id) AS DECIMAL(20))) AS ids"),
    )
    # Skip two-member buckets: one member is the leader, so the pair was already compared.
    unresolved_buckets = (
        cluster_stats.groupBy("bucket")
        .agg(
            F.expr("max(struct(size, label)).label AS largest"),
            F.expr("xxhash64(sum(ids)) AS group"),
            F.expr("count(*) > 1 AND sum(size) > 2 AS is_open"),
        )
        .where("is_open")
    )
    group_members = join_group_summary(members, unresolved_buckets, "bucket")
    is_probe_sql = (
        "explode(IF(label = largest, array(false), array(false, true))) AS is_probe"
    )
    return group_members.selectExpr("group", "doc_id", "label", is_probe_sql).distinct()


def _find_similarity_edges(
    groups: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between labels by comparing each group's probe rows with its non-probe rows."""
    groups = stored(groups)
    tile_size = DOCUMENTS_PER_TILE.of(groups.sparkSession)
    grid_sizes = groups.groupBy("group").agg(
        F.expr(f"ceil(count_if(is_probe) / {tile_size}) AS height"),
        F.expr(f"ceil(count_if(NOT is_probe) / {tile_size}) AS width"),
    )
    tile_ids_sql = """IF(is_probe,
        transform(sequence(0, width - 1), x -> pmod(xxhash64(doc_id), height) * width + x),
        transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(doc_id), width)))"""
    assignments = join_group_summary(groups, grid_sizes, "group").selectExpr(
        "group", f"explode({tile_ids_sql}) AS tile", "doc_id", "label", "is_probe"
    )
    tiles = assignments.join(
        sketches.select("doc_id", "totals", "shingles", "weights"), "doc_id"
    )
    return tiles.groupBy("group", "tile").applyInArrow(
        lambda tile: _find_spanning_edges(tile, threshold), "one BIGINT, other BIGINT"
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Merge the labels of similar rows and link each to the smallest label in its component."""
    keys = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    weights = np.frombuffer(b"".join(tile["weights"].to_pylist()), np.float32)
    sets = WeightedSets(
        keys,
        np.ascontiguousarray(weights.reshape(len(keys), -1).T),
        lengths_to_bounds(pc.binary_length(tile["shingles"]).to_numpy() // 8),
        np.array(tile["totals"].to_pylist()).T,
    )
    labels = tile["label"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    roots = labels.copy()
    for probe in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (roots != roots[probe])
        if is_candidate.any():
            matched_roots = np.append(
                roots[sets.similar_to(probe, is_candidate, threshold)], roots[probe]
            )
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return pa.table({"one": labels, "other": roots}).filter(labels != roots)


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")
