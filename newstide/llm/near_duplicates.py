"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Documents with identical shingle sets are collapsed into one *node*, so exact duplicates add no further cost.
2. Prefix filtering: each node is added to the posting lists of its sketch's rarest values, enough to guarantee
   that two sketches with sufficient overlap share a list. Boilerplate is frequent, so it is rarely indexed.
3. Each node is assigned to a *leader*, the most central node of its longest posting list, and nodes with the
   same leader are compared. This resolves a cluster of duplicates of any size in linear time.
4. In lists that still span several groups, the nodes outside the leader's group are compared with all others.

Nodes are compared in tiles of bounded size (``bottom_k.ShingleTile``), which return a spanning forest instead
of all pairs. There is no cap on posting list length, group size or matches per node.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newstide.llm.arrays import flatten_lists, list_lengths, to_list_array
from newstide.llm.bottom_k import SimilarityConfig, ShingleTile
from newstide.llm.components import connected_components
from newstide.llm.documents import KEY, select_keyed_rows, select_keyed_texts
from newstide.llm.tasks import Columns, map_groups, map_texts
from newstide.llm.workspace import Workspace
from newstide.operators.joins import fits_broadcast

NODES_PER_BLOCK = 400
SHINGLES_PER_BLOCK = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets (stored as 64-bit hashes) meets
    the threshold. ``component_id`` is the minimum id in the connected component, and that document is kept.

    A null or blank text has no shingles and no links. Every row counts as a document, so duplicate input
    rows are preserved in the output. A row with a null id is still compared, but is kept only if every id
    in its group is null. Other columns are ignored, and empty input gives an empty result.
    """
    groups = _assign_groups(docs, config)
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum id, with all its columns unchanged."""
    kept_keys = _assign_groups(docs, config).filter("wins").select(*KEY)
    return (
        select_keyed_rows(docs)
        .dropDuplicates(KEY)
        .join(kept_keys.distinct(), KEY, "left_semi")
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketched = _sketch_texts(texts, config, config.sketch_size)
        rows = workspace.store(
            sketched.withColumn("node", monotonically_increasing_id())
        )
        non_empty = rows.filter("n_shingles > 0")
        first_doc = F.min(
            struct(isnull("doc_id").alias("nameless"), "doc_id", *KEY, "node")
        )
        deduplicated = non_empty.groupBy("digest").agg(first_doc.alias("first"))
        nodes = workspace.store(deduplicated.withColumn("node", col("first.node")))

        sketches = non_empty.join(
            _broadcast_if_small(nodes.select("node")), "node", "left_semi"
        )
        postings = workspace.store(_build_postings(sketches, config, workspace))
        components = _cluster_similar_nodes(postings, nodes, texts, config, workspace)

        grouped = workspace.store(_with_component_id(nodes, components))
        representatives = workspace.store(
            grouped.groupBy("group").agg(F.min("first").alias("winner"))
        )
        representative_by_digest = workspace.store(
            grouped.join(representatives, "group").select("digest", "winner")
        )
        is_empty = col("n_shingles") == 0
        is_representative = expr(
            "winner.id_key = id_key AND winner.text_key = text_key"
        )
        groups = rows.join(representative_by_digest, "digest", "left").select(
            *KEY,
            "doc_id",
            "n_shingles",
            when(is_empty, col("doc_id"))
            .otherwise(col("winner.doc_id"))
            .alias("component_id"),
            (is_empty | is_representative).alias("wins"),
        )
        return Workspace(docs.sparkSession, "groups").store(groups)


def _broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its measured size is small enough."""
    return broadcast(stored_df) if fits_broadcast(stored_df) else stored_df


def _sketch_texts(
    texts: DataFrame, config: SimilarityConfig, sketch_size: int | None = None
) -> DataFrame:
    """Replace ``text`` with the size and digest of its shingle set and the ``sketch_size`` smallest hashes."""
    passthrough_df = texts.drop("text")
    passthrough_cols = passthrough_df.columns

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = config.shingle_sets(batch["text"])
        sketches = [shingles[:sketch_size] for shingles in shingle_sets]
        return [
            *batch.select(passthrough_cols).columns,
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            to_list_array(
                np.concatenate(sketches), [len(sketch) for sketch in sketches]
            ),
        ]

    sketch_schema = "n_shingles long, digest binary, shingles array<long>"
    return map_texts(
        texts,
        sketch_batch,
        f"{passthrough_df.schema.toNullable().toDDL()}, {sketch_schema}",
    )


def _build_postings(
    sketches: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build the inverted index postings (value, node, n_shingles, rarer) using prefix filtering.

    With values sorted by ascending frequency, if two sketches must share ``n`` values, the rarest of those
    precedes the last ``n - 1`` values of either sketch. ``rarer`` is a value's 0-based position in that order.
    """
    sketch_values = sketches.select(
        "node",
        "n_shingles",
        size("shingles").alias("size"),
        explode("shingles").alias("value"),
    )
    shared_values = workspace.store(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    by_frequency = sort_array(collect_list(struct("count", "value")))["value"]
    by_node = sketch_values.join(shared_values, "value").groupBy(
        "node", "n_shingles", "size"
    )
    postings = by_node.agg(by_frequency.alias("shared")).select(
        "*", posexplode("shared").alias("at", "value")
    )

    # A set this small fits in the union sketch with any similar set, so its estimates are exact.
    is_exact = col("n_shingles") < config.threshold * config.sketch_size
    min_overlap_ratio = when(is_exact, config.threshold).otherwise(
        config.least_estimate
    )
    postings = postings.withColumn("rarer", col("size") - size("shared") + col("at"))
    prefix_postings = postings.filter(
        col("rarer") <= col("size") - floor(min_overlap_ratio * col("size"))
    )
    return prefix_postings.select("value", "node", "n_shingles", "rarer")


def _n_blocks() -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes must be split into."""
    load = greatest(
        count("*") / NODES_PER_BLOCK, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    return ceil(load).alias("n_blocks")


def _block() -> Column:
    return pmod(xxhash64("node"), col("n_blocks")).alias("block")


def _with_component_id(
    rows: DataFrame, components: DataFrame, node: str = "node", name: str = "group"
) -> DataFrame:
    """Add column ``name`` with the component id (minimum node id) of the node in column ``node``."""
    return rows.join(components.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


def _cluster_similar_nodes(
    postings: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components (node, hub) of the similarity graph."""
    central_node = F.min(struct("rarer", "n_shingles", "node"))["node"]
    list_stats = postings.groupBy("value").agg(
        count("*").alias("length"), central_node.alias("leader"), _n_blocks()
    )
    shared_postings = postings.join(
        _broadcast_if_small(workspace.store(list_stats.filter("length > 1"))), "value"
    )
    longest_lists = shared_postings.groupBy("node").agg(
        F.max(struct("length", "leader", "n_blocks")).alias("list")
    )
    assignments = longest_lists.select("node", "list.*").select(
        "node", "leader", _block()
    )
    candidates = workspace.store(
        assignments.join(nodes.select("first.*"), "node").select(
            *assignments.columns, *KEY
        )
    )
    candidate_texts = (
        texts.join(_broadcast_if_small(candidates), KEY)
        .dropDuplicates(KEY)
        .select(*assignments.columns, "text")
    )
    members = workspace.store(_sketch_texts(candidate_texts, config).drop("digest"))

    leaders = members.select("leader", "block", col("leader").alias("node")).distinct()
    replicated_leaders = leaders.join(members.select("node", "shingles"), "node")
    tiles = (
        members.select(replicated_leaders.columns)
        .union(replicated_leaders)
        .withColumn("group", col("node"))
    )
    links = workspace.store(_compare_tiles(tiles, ["leader", "block"], config))
    components = connected_components(links, workspace)

    extra_links = _find_cross_block_links(
        shared_postings, members, _broadcast_if_small(components), config, workspace
    )
    if extra_links is not None and not extra_links.isEmpty():
        components = connected_components(components.union(extra_links), workspace)
    return _broadcast_if_small(components)


def _find_cross_block_links(
    postings: DataFrame,
    members: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame | None:
    """Compare nodes that share a posting list but were neither compared in a block nor otherwise linked.

    Each leader's nodes are split into two *sides*: those in its group and those outside it. Candidate pairs
    are formed between sides rather than nodes, so many lists with the same nodes yield the same few tiles.
    """
    members = _with_component_id(
        _with_component_id(members, components), components, "leader", "leading"
    )
    members = members.withColumn(
        "side", struct("leader", expr("group = leading AS joined"))
    )
    postings = _with_component_id(postings, components, "leader", "main").select(
        "value", "node", "main"
    )
    postings = workspace.store(
        postings.join(
            members.select("node", "leader", "block", "group", "side"), "node"
        )
    )
    has_multiple = [
        expr(f"min({name}) < max({name}) AS {name}s")
        for name in ("group", "leader", "block")
    ]
    unresolved_lists = (
        postings.groupBy("value")
        .agg(*has_multiple)
        .filter("groups AND (leaders OR blocks)")
    )
    unresolved_lists = workspace.store(unresolved_lists.select("value"))
    if unresolved_lists.isEmpty():
        return None

    postings = workspace.store(
        postings.join(_broadcast_if_small(unresolved_lists), "value", "left_semi")
    )
    members = members.join(postings.select("node").distinct(), "node", "left_semi")
    members = workspace.store(
        _prune_unmatchable_nodes(workspace.store(members), config).drop("block")
    )
    postings = postings.join(
        _broadcast_if_small(members.select("node")), "node", "left_semi"
    )
    sides = workspace.store(
        postings.groupBy("value", "side").agg(expr("max(group != main) AS outside"))
    )
    if sides.filter("outside").isEmpty():
        return None

    candidates = sides.filter("outside").join(
        sides.select("value", col("side").alias("other")), "value"
    )
    candidates = candidates.filter("side != other OR NOT side.joined")
    pairs = candidates.selectExpr(
        "least(side, other) AS one", "greatest(side, other) AS other"
    ).distinct()
    return workspace.store(
        _compare_tiles(_build_tiles(pairs, members, workspace), ["tile"], config)
    )


def _prune_unmatchable_nodes(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop nodes that have too many unique shingles to be similar to any other member.

    This avoids pairwise comparison of pages that wrap a little unique text in the same boilerplate.
    """
    shingles = members.select("node", explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("n_holders")
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    max_unique = ceil((1 - config.threshold) * col("n_shingles"))
    return (
        members.join(unique_counts, "node", "left")
        .filter(coalesce("n_own", lit(0)) <= max_unique)
        .drop("n_own")
    )


def _build_tiles(
    pairs: DataFrame, members: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign the members of each pair of sides to tiles, one per combination of the two sides' blocks."""
    block_counts = _broadcast_if_small(
        workspace.store(members.groupBy("side").agg(_n_blocks()))
    )
    for side_col in ("one", "other"):
        pairs = pairs.join(block_counts.toDF(side_col, "n_blocks"), side_col)
        pairs = pairs.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        pairs = pairs.withColumn(
            side_col, struct(col(side_col).alias("side"), "block")
        ).select("one", "other")
    tiles = pairs.filter("one <= other").select(
        array_distinct(array("one", "other")).alias("tile")
    )
    blocks = members.join(block_counts, "side").withColumn("block", _block())
    return tiles.select("tile", inline("tile")).join(blocks, ["side", "block"])


def _compare_tiles(
    tiles: DataFrame, keys: list[str], config: SimilarityConfig
) -> DataFrame:
    """Return the links (node, hub) between groups found to be similar within a tile."""

    def compare_tile(tile: pa.Table) -> Columns:
        old_groups = np.asarray(tile["group"])
        _, group_indices, group_sizes = np.unique(
            old_groups, return_inverse=True, return_counts=True
        )
        pivot = np.argmax(group_sizes[group_indices] + np.asarray(tile["leads"]))
        shingle_tile = ShingleTile(
            flatten_lists(tile["shingles"]), list_lengths(tile["shingles"]), config
        )
        new_groups = shingle_tile.connect(old_groups, pivot)
        merged_groups, first_indices = np.unique(
            old_groups[new_groups != old_groups], return_index=True
        )
        return [merged_groups, new_groups[new_groups != old_groups][first_indices]]

    tiles = tiles.select(*keys, "group", "shingles", expr("node = leader AS leads"))
    return map_groups(tiles, keys, compare_tile, "node long, hub long")
