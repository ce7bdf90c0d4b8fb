"""Near-duplicate detection using an exact, vertically partitioned Jaccard self-join on word shingles.

The global shingle ordering is split into fragments, and every set into one segment per fragment. A pair's overlap is
counted per fragment and then summed (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for
Big Data Analytics", 2017). A pair is pruned only if it provably cannot change a group:

- Similar sets must share one of their rarest shingles, early enough for the remaining shingles to reach the threshold
  (prefix and positional filters).
- Pairs that are already connected are redundant. The sets in a shingle's posting list are therefore compared with a
  few *pivots* from that list per pass, until all are connected or have been pivots. A million near-duplicates then
  cost about a million comparisons instead of a million squared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
)

from tabvote.llm.components import LABEL_SCHEMA, connected_components
from tabvote.llm.copies import duplicate_index, hot_keys, deduplicate_hot_keys
from tabvote.llm.documents import (
    KEY,
    doc_id_from_key,
    pack_rows,
    coalesce_for_rows,
    staged,
    join_aggregate,
)
from tabvote.llm.shingles import find_shared_shingles, shingle_sets
from tabvote.sources.small import create_local_df

PIVOT_GROWTH = 32
# Up to this limit, Spark selects each group's top rows within every task before the shuffle.
MAX_PIVOTS_PER_PASS = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or self.fragments < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and fragments must be positive, and percent from 1 to 100"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width forms a single
    shingle. A text that is null or has no words matches nothing. Shingles and sets are compared by 64-bit hashes.

    Duplicate rows each get an output row. Rows with a null id are matched but never supply the ``component_id``, which
    is null if no row in the group has an id. Other columns are not read, and empty input gives an empty result.
    """
    return _assign_representatives(
        *_compute_shingle_sets(docs, similarity), similarity
    ).select(
        doc_id_from_key(),
        "n_shingles",
        doc_id_from_key("leader.doc_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all columns unchanged.

    Ties, such as between duplicate rows, are broken by a row hash. Texts with no words form their own groups.
    """
    docs, sets = _compute_shingle_sets(docs, similarity)
    representatives = _assign_representatives(docs, sets, similarity).where(
        struct(*KEY) == col("leader")
    )
    representative_rows = pack_rows(docs).join(
        representatives.select(*KEY).distinct(), KEY, "left_semi"
    )
    return (
        representative_rows.withColumn("copy", duplicate_index())
        .where(col("copy") == 0)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join to list all matching pairs. Output is quadratic in the distinct sets per group.

    Returns the edges (``left_id`` < ``right_id``, and ``jaccard``) and the set membership (``doc_id`` and ``set_id``).
    Documents with identical sets match each other, and appear in the edges only under their smallest id, the
    ``set_id``. Rows with no words are in neither table; other cases are handled as in ``near_duplicate_groups``.
    """
    docs, sets = _compute_shingle_sets(docs, similarity)
    distinct_sets, nodes = _prepare(docs, sets, similarity)
    postings = staged(
        _filter_active_postings(_build_prefix_index(nodes, similarity)), "holders"
    )
    edges = _similar(
        staged(_generate_candidate_pairs(postings, postings), "candidates"),
        nodes,
        similarity.percent,
    )
    set_ids = distinct_sets.select("node", col("first.doc_key").alias("set_key"))
    edges = edges.join(set_ids.toDF("left", "a"), "left").join(
        set_ids.toDF("right", "b"), "right"
    )
    id_cols = doc_id_from_key(least("a", "b")).alias("left_id"), doc_id_from_key(
        greatest("a", "b")
    ).alias("right_id")
    membership = sets.join(set_ids, "node").select(
        doc_id_from_key(), doc_id_from_key("set_key").alias("set_id")
    )
    return edges.select(*id_cols, "jaccard"), membership


def _compute_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with hot keys deduplicated, and the shingle set of every input row."""
    sets = shingle_sets(docs, similarity.width)
    return deduplicate_hot_keys(docs, hot_keys(sets)), sets


def _prepare(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct set's size and ``first`` row key, and the segments of the sets that could match."""
    agg_exprs = F.max("n_shingles").alias("size"), F.min(struct(*KEY)).alias("first")
    distinct_sets = staged(
        sets.where(col("n_shingles") > 0).groupBy("node").agg(*agg_exprs),
        "distinct-sets",
    )
    shared_shingles = find_shared_shingles(docs, sets, similarity.width).join(
        distinct_sets.drop("first"), "node"
    )
    return distinct_sets, staged(
        _prefixes_and_segments(shared_shingles, similarity), "segments"
    )


def _assign_representatives(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's key, set size and representative (``leader``), the smallest key in its group."""
    distinct_sets, nodes = _prepare(docs, sets, similarity)
    distinct_sets = _join_component_labels(
        distinct_sets, _find_similarity_components(nodes, similarity)
    )
    representatives = join_aggregate(
        distinct_sets,
        distinct_sets.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    rows = sets.join(representatives.select("node", "leader"), "node", "left")
    return rows.select(
        *KEY, "n_shingles", coalesce("leader", struct(*KEY)).alias("leader")
    )


def _join_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _prefixes_and_segments(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the prefix (rarest shingles) and per-fragment segments of nodes with enough shared shingles to match."""

    def get_fragment_index(shingle: Column) -> Column:
        return shiftright((shiftright(shingle, 32) + 2**31) * similarity.fragments, 32)

    def build_segment(fragment: int) -> Column:
        return F.filter(
            "shingles", lambda shingle: get_fragment_index(shingle) == fragment
        )

    overlap_slack = size("shingles") - ceil(
        col("size") * similarity.percent / 100
    ).cast("int")
    return nodes.where(overlap_slack >= 0).select(
        "node",
        "size",
        size("shingles").alias("n_shared"),
        F.slice("shingles", 1, overlap_slack + 1).alias("prefix"),
        array(*map(build_segment, range(similarity.fragments))).alias("segments"),
    )


def _build_prefix_index(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one posting for each shingle in a node's prefix.

    ``reach`` is the size of the largest set the node can match through that shingle: if it is the first shingle two
    sets share, their overlap is at most the number of shingles from that position onwards.
    """
    max_overlap = (col("n_shared") - col("position")).cast("long")
    max_match_size = floor(
        max_overlap * (100 + similarity.percent) / similarity.percent
    ) - col("size")
    postings = nodes.select(
        "node", "size", "n_shared", posexplode("prefix").alias("position", "shingle")
    )
    postings = postings.select("shingle", "node", "size", max_match_size.alias("reach"))
    return postings.withColumns({"component": col("node"), "followers": lit(0)})


def _find_similarity_components(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component labels of the similarity graph, as assigned by ``connected_components``."""
    postings = _build_prefix_index(nodes, similarity)
    n_postings = nodes.agg(F.sum(size("prefix"))).first()[0] or 0
    labels = create_local_df(nodes.sparkSession, [], LABEL_SCHEMA)
    n_pivots = 1
    while n_postings := (
        postings := staged(
            coalesce_for_rows(_filter_active_postings(postings), n_postings), "holders"
        )
    ).count():
        pivots = staged(
            coalesce_for_rows(_select_pivots(postings, n_pivots), n_postings), "pivots"
        )
        pairs = staged(
            coalesce_for_rows(
                _generate_candidate_pairs(postings, pivots), n_postings * n_pivots
            ),
            "candidates",
        )
        edges = _similar(pairs, nodes, similarity.percent).drop("jaccard")
        labels = connected_components(
            labels.union(staged(coalesce_for_rows(edges, pairs.count()), "links"))
        )

        component_sizes = coalesce_for_rows(
            labels.groupBy("component").agg(count("*").alias("followers")),
            labels.count(),
        )
        remaining = postings.join(pivots, ["shingle", "node"], "left_anti").drop(
            "component", "followers"
        )
        postings = _join_component_labels(remaining, labels).join(
            staged(component_sizes, "followers"), "component", "left"
        )
        n_pivots = min(n_pivots * PIVOT_GROWTH, MAX_PIVOTS_PER_PASS)
    return labels


def _pivot_order() -> Column:
    """Sort small components first, since the largest needs no pivot. Break ties by widest range of matchable sizes."""
    return struct(
        "followers",
        (col("size") - col("reach")).alias("narrowness"),
        "component",
        "node",
    )


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings that could still match a node in another component through their shingle."""
    shingle_stats = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_divided"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("widest_reach"),
    )
    in_bounds = (col("least_size") <= col("reach")) & (
        col("size") <= col("widest_reach")
    )
    return (
        join_aggregate(postings, shingle_stats.where("is_divided"), "shingle")
        .where(in_bounds)
        .select(*postings.columns)
    )


def _select_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("shingle").orderBy(_pivot_order()))
    return (
        postings.withColumn("place", rank)
        .where(col("place") <= n_pivots)
        .drop("place", "followers")
    )


def _generate_candidate_pairs(postings: DataFrame, pivots: DataFrame) -> DataFrame:
    pivots = pivots.select(
        "shingle", struct("node", "size", "reach", "component").alias("pivot")
    )
    is_candidate = (
        (col("component") != col("pivot.component"))
        & (col("size") <= col("pivot.reach"))
        & (col("pivot.size") <= col("reach"))
    )
    pairs = postings.join(pivots, "shingle").where(is_candidate)
    return pairs.select(
        least("node", "pivot.node").alias("left"),
        greatest("node", "pivot.node").alias("right"),
        (col("size") + col("pivot.size")).alias("sizes"),
    ).distinct()


def _similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""

    def explode_segments(side: str) -> DataFrame:
        segments = nodes.select(
            col("node").alias(side),
            posexplode("segments").alias("fragment", f"{side}_segment"),
        )
        return segments.where(size(f"{side}_segment") > 0)

    segment_pairs = pairs.join(explode_segments("left"), "left").join(
        explode_segments("right"), ["right", "fragment"]
    )
    partial_overlap = size(array_intersect("left_segment", "right_segment"))
    overlaps = segment_pairs.groupBy("left", "right", "sizes").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    overlap = col("overlap")
    union = col("sizes") - col("overlap")
    return overlaps.where(100 * overlap >= percent * union).select(
        "left", "right", (overlap / union).alias("jaccard")
    )
