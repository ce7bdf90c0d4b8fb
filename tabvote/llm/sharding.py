"""Equal-sized sharding that co-locates linked documents, using balanced label propagation on the DataFrame API.

Linked and duplicate documents are initially grouped with their smallest-id neighbour, and the groups are distributed
evenly across shards. In each iteration, nodes propose a move to the shard that holds most of their neighbours. A shard
accepts rows up to its capacity net of outgoing moves, so full shards can swap rows (Ugander and Backstrom, "Balanced
Label Propagation for Partitioning Massive Graphs", 2013). All other documents skip label propagation and fill the
remaining capacity afterwards.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    crc32,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tabvote.functions.columns import constant
from tabvote.llm.copies import COPIES_PER_RUN, explode_duplicates, join_findings
from tabvote.llm.documents import (
    KEY,
    NULL_ID_SENTINEL,
    doc_id_from_key,
    row_key,
    coalesce_for_rows,
    staged,
    text_or_empty,
    join_aggregate,
)
from tabvote.llm.quotas import Route, compute_move_quotas
from tabvote.llm.ranking import with_offset


def plan_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, *, seed: int = 42
) -> DataFrame:
    """Build a shard manifest with one row per input row. Shard row counts differ by at most one.

    The manifest contains ``doc_id``, ``n_bytes`` and ``text_crc32`` of the UTF-8 text, ``shard`` (zero-based), ``slot``
    (a shuffled position in the shard, contiguous from 0), the row key and ``copy``. ``links`` has two id columns; links
    with a null or unknown endpoint are ignored. By default, exact duplicate texts are linked. Balance takes priority,
    so a group that exceeds a shard's remaining capacity is split. The result depends on the rows and the seed, but not
    on row order or partitioning.

    Null text is treated as empty. Rows that share an id move together and each get a slot, as do identical texts
    without an id. Other columns are not read. With fewer rows than shards, the last shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = text_or_empty().cast("binary")
    doc_metadata = docs.select(
        *row_key(),
        length(text).cast("long").alias("n_bytes"),
        crc32(text).alias("text_crc32"),
    )
    members = staged(
        doc_metadata.groupBy(*doc_metadata.columns).agg(F.count("*").alias("copies")),
        "shard-members",
    )
    n_rows = members.agg(F.sum("copies")).first()[0] or 0
    capacity = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]

    members = members.withColumn("node", coalesce(doc_id_from_key(), "text_key"))
    members_with_id = members.where(col("doc_key") != NULL_ID_SENTINEL)
    edges = _symmetrize_links(
        _link_exact_duplicates(members)
        if links is None
        else _drop_dangling_links(links, members_with_id)
    )
    edges = staged(coalesce_for_rows(edges, n_rows), "shard-edges")
    labels = _propagate_labels(
        edges, _initialize_labels(edges, members, capacity, seed), capacity, seed
    )

    assigned = staged(
        _assign_rows_to_shards(members, labels, capacity, seed), "shard-rows"
    )
    ranked = with_offset(
        assigned,
        "shard",
        xxhash64(lit(seed), "shard", *KEY, "copy"),
        [*KEY, "copy"],
        lit(1),
    )
    return ranked.select(
        doc_id_from_key(),
        "n_bytes",
        "text_crc32",
        "shard",
        col("offset").alias("slot"),
        *KEY,
        "copy",
    )


def with_shards(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot`` from a manifest built for the same rows, replacing any columns with those names."""
    assignments = staged(
        manifest.select(*KEY, "copy", struct("shard", "slot").alias("finding")),
        "shard-places",
    )
    return join_findings(docs, assignments)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _link_exact_duplicates(members: DataFrame) -> DataFrame:
    """Build a star graph per duplicated text, linking every duplicate to the one with the smallest id."""
    content_cols = ["text_key", "n_bytes", "text_crc32"]
    hubs = members.groupBy(*content_cols).agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    return join_aggregate(members, hubs.where(col("n") > 1), content_cols).select(
        "node", "hub"
    )


def _drop_dangling_links(links: DataFrame, members: DataFrame) -> DataFrame:
    ids = members.select("doc_key")
    return (
        links.toDF("a", "b")
        .join(ids.toDF("a"), "a", "left_semi")
        .join(ids.toDF("b"), "b", "left_semi")
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    pairs = links.toDF("a", "b").where(col("a") != col("b"))
    return pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    ).distinct()


def _lookup_by_shard(values: list[int], shard_col: str = "shard") -> Column:
    return get(constant(values, "array<long>"), col(shard_col))


def _find_range_index(position: Column, ends: list[int]) -> Column:
    """Count the sorted ``ends`` that are <= ``position``. Uses binary search because the shard count can be large."""
    boundaries = constant(ends, "array<long>")
    steps = [1 << bit for bit in reversed(range(len(ends).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= position, index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def _compute_remaining_capacity(labels: DataFrame, capacity: list[int]) -> list[int]:
    load_by_shard = dict(
        coalesce_for_rows(
            labels.groupBy("shard").agg(F.sum("weight")), len(capacity)
        ).collect()
    )
    return [
        max_rows - load_by_shard.get(shard, 0)
        for shard, max_rows in enumerate(capacity)
    ]


def _initialize_labels(
    edges: DataFrame, members: DataFrame, capacity: list[int], seed: int
) -> DataFrame:
    """Assign an initial ``shard`` to every ``node`` with links or multiple rows. ``weight`` is the node's row count.

    The slots of all shards form one contiguous range. Each group gets an interval proportional to its row count, so
    at most one group spans each shard boundary, regardless of how full the shards are.
    """
    n_rows = sum(capacity)
    shard_ends = list(accumulate(capacity))
    weights = members.groupBy("node").agg(F.sum("copies").alias("weight"))
    nodes = weights.join(
        edges.groupBy("node").agg(F.min("neighbour").alias("least")), "node", "left"
    )
    nodes = nodes.where(isnotnull("least") | (col("weight") > 1))
    nodes = nodes.select("node", "weight", least("node", "least").alias("leader"))
    nodes = staged(coalesce_for_rows(nodes, n_rows), "shard-nodes")
    n_grouped = nodes.agg(F.sum("weight")).first()[0] or 0

    def scale_offset(offset: Column) -> Column:
        return offset + floor(offset * ((n_rows - n_grouped) / max(n_grouped, 1)))

    groups = (
        nodes.groupBy("leader")
        .agg(F.sum("weight").alias("size"))
        .withColumn("line", lit(0))
    )
    size = col("size")
    start = col("start")
    boundary = col("border")
    groups = with_offset(
        groups, "line", xxhash64(lit(seed), "leader"), ["leader"], size
    )
    groups = groups.withColumn("start", scale_offset(col("offset"))).withColumn(
        "shard", _find_range_index(start, shard_ends)
    )
    should_align = (start + size > boundary) & (
        boundary + size <= scale_offset(col("offset") + size)
    )
    groups = groups.withColumn("border", _lookup_by_shard(shard_ends))
    group_starts = groups.select(
        "leader", when(should_align, boundary).otherwise(start).alias("start")
    )

    ranked = with_offset(
        nodes, "leader", xxhash64(lit(seed), "node"), ["node"], col("weight")
    )
    positioned = join_aggregate(ranked, group_starts, "leader").withColumn(
        "place", start + col("offset")
    )
    return staged(
        positioned.select(
            "node", "weight", _find_range_index(col("place"), shard_ends).alias("shard")
        ),
        "shard-starts",
    )


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, capacity: list[int], seed: int
) -> DataFrame:
    """Move nodes until no proposed move is feasible. Each iteration reduces the edge cut, so the loop terminates."""
    n_rows = max(edges.count(), labels.count())

    def materialize(df: DataFrame) -> DataFrame:
        return staged(coalesce_for_rows(df, n_rows), "shard-pass")

    for iteration_seed in count(seed):
        remaining_capacity = _compute_remaining_capacity(labels, capacity)
        # If no first-choice move is feasible, fall back to the best shard that already has spare capacity.
        for weight_limits in (capacity, remaining_capacity):
            if (
                moves := materialize(_propose_moves(edges, labels, weight_limits))
            ).isEmpty():
                return labels
            moves = materialize(_drop_conflicting_moves(moves, edges, iteration_seed))
            if quotas := compute_move_quotas(
                _count_moves_by_route(moves), remaining_capacity
            ):
                break
        else:
            return labels
        with_targets = labels.join(
            _apply_move_quotas(moves, quotas, iteration_seed), "node", "left"
        )
        labels = materialize(
            with_targets.select(
                "node", "weight", coalesce("target", "shard").alias("shard")
            )
        )


def _propose_moves(
    edges: DataFrame, labels: DataFrame, weight_limits: list[int]
) -> DataFrame:
    """Return nodes with more neighbours in a ``target`` shard than in their own, with the difference as ``gain``.

    Only shards whose weight limit is at least the node's weight are considered as targets.
    """
    neighbour_labels = edges.join(
        labels.select(col("node").alias("neighbour"), col("shard").alias("target")),
        "neighbour",
    )
    votes = (
        neighbour_labels.groupBy("node", "target")
        .agg(F.count("*").alias("votes"))
        .join(labels, "node")
    )
    # Pack votes and shard id into one score, so max() picks the most votes and breaks ties by highest shard id.
    score = when(
        col("weight") <= _lookup_by_shard(weight_limits, "target"),
        col("votes") * len(weight_limits) + col("target"),
    )
    node_stats = votes.groupBy("node", "weight", "shard").agg(
        F.max(score).alias("appeal"),
        F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
            "at_home"
        ),
        F.sum("votes").alias("degree"),
    )
    target = (col("appeal") % len(weight_limits)).cast("int").alias("target")
    gain = (floor(col("appeal") / len(weight_limits)) - col("at_home")).alias("gain")
    return node_stats.select("node", "weight", "shard", "degree", target, gain).where(
        col("gain") > 0
    )


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Keep only moves whose gain holds regardless of which other remaining moves are applied.

    A node gains nothing from a neighbour that leaves the target shard in the same iteration, so the higher-degree node
    is deferred. Ties are broken by a seeded hash, which preserves moves in both directions so shards can swap rows.
    """
    rank = struct("degree", xxhash64(lit(seed), "node").alias("lot"), "node")
    ranked_moves = moves.select("node", struct("shard", "target", rank.alias("rank")))
    pairs = edges.join(ranked_moves.toDF("node", "coming"), "node").join(
        ranked_moves.toDF("neighbour", "going"), "neighbour"
    )
    conflicts = pairs.where(col("coming.target") == col("going.shard"))
    deferred_nodes = conflicts.select(
        greatest("coming.rank", "going.rank")["node"].alias("node")
    ).distinct()
    return moves.join(deferred_nodes, "node", "left_anti")


def _count_moves_by_route(moves: DataFrame) -> dict[Route, int]:
    """Count the proposed moves on each route, ordered by descending gain per row."""
    gain_per_row = (F.sum("gain") / F.sum("weight")).alias("gain")
    routes = (
        moves.groupBy(*Route._fields)
        .agg(F.count("*").alias("nodes"), gain_per_row)
        .collect()
    )
    return {
        Route(*row[:3]): row.nodes
        for row in sorted(routes, key=lambda row: (-row.gain, row))
    }


def _apply_move_quotas(
    moves: DataFrame, quotas: dict[Route, int], seed: int
) -> DataFrame:
    """Select the highest-gain moves on each route, up to the route's quota."""
    columns = [
        constant(list(values), "array<long>")
        for values in (*zip(*quotas), quotas.values())
    ]
    quotas_df = moves.sparkSession.range(1, numPartitions=1).select(
        inline(arrays_zip(*columns))
    )
    with_quotas = moves.join(
        quotas_df.toDF(*Route._fields, "quota"), list(Route._fields)
    )
    with_quotas = with_quotas.withColumn("route", struct(*Route._fields))
    ranked = with_offset(
        with_quotas,
        "route",
        xxhash64(lit(seed), "target", "node"),
        ["node"],
        lit(1),
        -col("gain"),
    )
    return ranked.where(col("offset") < col("quota")).select("node", "target")


def _assign_rows_to_shards(
    members: DataFrame, labels: DataFrame, capacity: list[int], seed: int
) -> DataFrame:
    """Assign rows to their node's shard up to its capacity. Overflow and unlabelled rows fill the remaining slots.

    Each shard is filled node by node in ascending weight order, so an over-capacity shard splits few nodes.
    """
    remaining_capacity = _compute_remaining_capacity(labels, capacity)
    overflow_starts = [0, *accumulate(max(-free, 0) for free in remaining_capacity)]
    free_slot_ends = list(accumulate(max(free, 0) for free in remaining_capacity))

    labelled_rows = explode_duplicates(
        members.join(labels, "node", "left").fillna(
            {"shard": len(capacity), "weight": 1}
        )
    )
    # Salt nodes with very many rows so that their ranking is distributed across tasks.
    salt = when(col("weight") > COPIES_PER_RUN, xxhash64("text_key", "copy"))
    sort_hash = xxhash64(lit(seed), "shard", "node", salt)
    ranked = with_offset(
        labelled_rows, "shard", sort_hash, [*KEY, "copy"], lit(1), col("weight")
    )
    overflow_offset = col("offset") - _lookup_by_shard([*capacity, 0])
    with_overflow_index = ranked.withColumn(
        "in_line", _lookup_by_shard(overflow_starts) + overflow_offset
    )
    shard = when(overflow_offset < 0, col("shard")).otherwise(
        _find_range_index(col("in_line"), free_slot_ends)
    )
    return with_overflow_index.select(
        *KEY, "copy", "n_bytes", "text_crc32", shard.alias("shard")
    )
