"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles with grouped prefix filtering.

Implements GroupJoin from Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012). Given a global shingle
order, two sets can meet the threshold only if their prefixes overlap. Sets with the same size and prefix get the same
result from every filter, so they form a *group*. The prefix, length and position filters run on group pairs, and only
the surviving candidates are expanded into set pairs and verified.

The number of edges in a cluster can be quadratic in its size, but clustering only needs enough of them to keep it
connected. The join therefore runs in two passes. The first compares each group with a few *leaders* of each shingle in
its prefix, which is linear and connects most of each cluster. The second checks all remaining pairs without generating
those within a cluster. No edge between two clusters is missed, so the clusters match those of the full join.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from pairsync.functions.columns import bind, named_struct
from pairsync.llm.corpus import (
    join_results,
    select_keyed_rows,
    store,
    materialize_result,
)
from pairsync.llm.shingles import SEGMENT_BYTES, build_ordered_shingle_sets
from pairsync.operators.graph import MAX_ROWS_PER_TASK, connected_components
from pairsync.operators.joins import lookup

DEFAULT_SHINGLE_WIDTH = 5
DEFAULT_THRESHOLD = 0.8

_LEADERS_PER_TOKEN = 3
_EDGE_COLUMNS = ["node", "other_node"]


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    threshold: float = DEFAULT_THRESHOLD,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    Text is split on whitespace, with A-Z lowercased. Each document becomes a set of distinct ``width``-word shingles,
    or a single shingle if it has fewer words. Shingles are compared by hashes of at least 56 bits. Documents match if
    their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected
    component, or null if all are null.

    Null texts and texts without words never match. Duplicate rows that contain words match each other. Long texts are
    not truncated, empty input returns no rows, and other columns are ignored.
    """
    cluster_fn = partial(
        _cluster_documents,
        width=width,
        threshold=threshold,
        segment_bytes=segment_bytes,
    )
    return materialize_result(documents, cluster_fn).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    threshold: float = DEFAULT_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a mapping from documents to sets.

    The first DataFrame has one row per pair, with ``set_id``, ``other_set_id`` and ``similarity``. The second maps each
    ``doc_id`` to its ``set_id``, which is null if too many shingles are unique to the document for it to match. Edge
    cases are handled as in ``cluster_near_duplicates``.

    Intended for corpus exploration, since a cluster of n distinct texts can produce n * (n - 1) / 2 pairs.
    Deduplication only needs the clusters.
    """
    similarity = _validate_params(width, threshold)
    doc_shingles = build_ordered_shingle_sets(documents, width, similarity)
    sets = store(_deduplicate_sets(doc_shingles, similarity))
    prefix_index = _build_prefix_index(sets, similarity)
    candidates = lookup(
        prefix_index.filter(_is_in_indexing_prefix(similarity)),
        _add_other_prefix(prefix_index, "token"),
        ["token"],
        "inner",
    )
    group_pairs = _filter_group_pairs(candidates, similarity)
    edges = _verify(group_pairs, sets, "group", "group", similarity).filter(
        "group != other_group OR node < other_node"
    )
    pairs = edges.select(
        "node",
        "other_node",
        _intersection_size() / (col("size") + col("other_size") - _intersection_size()),
    )
    members = lookup(
        doc_shingles, sets.select("content", "node"), ["content"]
    ).selectExpr("key.doc_id", "node AS set_id")
    return pairs.toDF("set_id", "other_set_id", "similarity"), members


def count_similar_documents(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other matching rows, from the output of ``find_similar_pairs``.

    Exact duplicates are counted per set to avoid generating their pairs. Null texts and texts without words have no
    matches. Duplicate rows match each other and each get a count. Empty input returns no rows.
    """
    copy_counts = (
        members.dropna(subset="set_id")
        .groupBy("set_id")
        .agg(count("*").alias("copies"))
    )
    directed_edges = pairs.select("set_id", "other_set_id").union(
        pairs.select("other_set_id", "set_id")
    )
    neighbor_counts = lookup(
        directed_edges, copy_counts, {"set_id": "other_set_id"}, "inner"
    ).select("set_id", "copies")
    match_counts = (
        neighbor_counts.union(copy_counts)
        .groupBy("set_id")
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    return lookup(members, match_counts, ["set_id"]).select(
        "doc_id", coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = DEFAULT_SHINGLE_WIDTH,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Keep the first row of each cluster unchanged, ordering by ``doc_id`` (nulls last) and then by text hash.

    Remaining ties are broken by the sort order of the row's JSON. Rows without words are singleton clusters, so all of
    them are kept. Long texts are not truncated, and empty input returns no rows.
    """

    def flag_duplicates(corpus: DataFrame) -> DataFrame:
        clustered = _cluster_documents(corpus, width, threshold, SEGMENT_BYTES).filter(
            "component_size > 1"
        )
        return clustered.groupBy(
            "key", (col("key") == col("first")).alias("stays")
        ).count()

    rows = select_keyed_rows(documents)
    dedup_flags = materialize_result(documents, flag_duplicates)
    deduplicated = join_results(
        rows, dedup_flags.filter("NOT stays OR count > 1").select("key"), "left_anti"
    )
    duplicate_keys = dedup_flags.filter("stays AND count > 1").select("key")
    if not duplicate_keys.isEmpty():
        tied_rows = join_results(rows, duplicate_keys, "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key").agg(min_by("row", to_json("row")))
        )
    return deduplicated.select("row.*")


def _validate_params(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles have at least one word, and the threshold is above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _cluster_documents(
    documents: DataFrame, width: int, threshold: float, segment_bytes: int
) -> DataFrame:
    """Return each document's ``key``, ``size``, cluster representative key (``first``) and ``component_size``."""
    similarity = _validate_params(width, threshold)
    doc_shingles = build_ordered_shingle_sets(
        documents, width, similarity, segment_bytes
    )
    sets = store(_deduplicate_sets(doc_shingles, similarity))
    labelled_sets = _with_components(
        sets.drop("shared"), _find_similarity_components(sets, similarity)
    )
    clusters = labelled_sets.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    clusters = lookup(
        labelled_sets.select("content", "component"), clusters, ["component"]
    )
    clustered = lookup(
        doc_shingles.filter("content IS NOT NULL"), clusters, ["content"]
    )
    singletons = doc_shingles.filter("content IS NULL").selectExpr(
        "key", "size", "key", "1L"
    )
    return clustered.selectExpr(
        "key", "size", "first.key AS first", "component_size"
    ).union(singletons)


def _deduplicate_sets(doc_shingles: DataFrame, similarity: Fraction) -> DataFrame:
    """Collapse identical sets into one ``node``, identified by their smallest row ID, so each is joined only once."""
    by_content = doc_shingles.filter("content IS NOT NULL").groupBy("content", "size")
    sets = by_content.agg(
        F.min("row").alias("node"),
        first("shared").alias("shared"),
        count("*").alias("copies"),
        F.min(struct(col("key.doc_id").isNull().alias("lacks_id"), "key")).alias(
            "first"
        ),
    )
    # A hash collision between two groups only produces extra candidate pairs.
    return sets.withColumn("group", xxhash64("size", _prefix_tokens(similarity)))


def _prefix_tokens(similarity: Fraction) -> Column:
    """Return a set's prefix without the shingles unique to it, which sort first as the rarest but can never match."""
    min_overlap = f"(size * {similarity.numerator} + {similarity.denominator - 1}) DIV {similarity.denominator}"
    return expr(f"slice(shared, 1, int(size(shared) - {min_overlap} + 1))")


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each set's ``component`` and ``part``, a key for the members of its group within that component."""
    labelled_sets = sets.join(components.hint("shuffle_hash"), "node", "left")
    labelled_sets = labelled_sets.withColumn("component", coalesce("component", "node"))
    return labelled_sets.withColumn("part", struct("group", "component"))


def _build_prefix_index(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return one row per ``group`` and prefix ``token``, with the group's ``members`` count and smallest ``node``."""
    groups = sets.groupBy(
        "group",
        "size",
        size("shared").alias("n_shared"),
        _prefix_tokens(similarity).alias("prefix"),
    )
    groups = groups.agg(count("*").alias("members"), F.min("node").alias("node"))
    entries = groups.select("*", posexplode("prefix").alias("position", "token"))
    return store(
        entries.selectExpr(
            "token", "group", "node", "members", "size", "n_shared - position AS reach"
        )
    )


def _find_similarity_components(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Find the connected components of the similarity graph over distinct sets."""
    prefix_index = _build_prefix_index(sets, similarity)
    # Each set has only a few edges, and connected components needs fewer passes when they span fewer partitions.
    n_partitions = _LEADERS_PER_TOKEN * sets.count() // MAX_ROWS_PER_TASK + 1

    leader_edges = _verify(
        _build_leader_pairs(prefix_index, similarity), sets, "group", "node", similarity
    ).select(_EDGE_COLUMNS)
    components = connected_components(leader_edges.repartition(n_partitions))

    labelled_sets = _with_components(sets, components)
    parts = store(labelled_sets.select("group", "component", "part").distinct())
    group_pairs = store(_find_cross_component_groups(prefix_index, parts, similarity))
    if group_pairs.isEmpty():
        return components
    part_pairs = store(_expand_to_part_pairs(group_pairs, parts))
    edges = components.union(
        _verify(part_pairs, labelled_sets, "part", "part", similarity).select(
            _EDGE_COLUMNS
        )
    )
    return connected_components(edges.repartition(n_partitions))


def _meets_threshold(similarity: Fraction, overlap: Column) -> Column:
    """Check whether sets of ``size`` and ``other_size`` that share ``overlap`` shingles meet the threshold."""
    union_size = col("size") + col("other_size") - overlap
    return (
        overlap.cast("long") * similarity.denominator
        >= union_size * similarity.numerator
    )


def _passes_filters(similarity: Fraction) -> Column:
    """Check whether two groups that share a token pass the length and position filters.

    ``reach`` is the number of shingles in a set from that token onward. If it is the first shared token, the overlap is
    bounded by the smaller reach, which in turn is bounded by the smaller size.
    """
    return _meets_threshold(similarity, least("reach", "other_reach"))


def _add_other_prefix(rows: DataFrame, *kept: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name not in kept}
    )


def _build_leader_pairs(prefix_index: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each ``group`` with its own first member and that of each of its tokens' leaders, as ``other_node``.

    A token's leaders are the group where it appears earliest (the original, if the others are edited copies), the
    largest group and an arbitrary group.
    """
    rank_keys = (expr("reach / size"), col("members"), col("group"))
    leader = struct("node", "size", "reach")
    leader_aggs = (
        max_by(leader, struct(rank_key, "members", "group")) for rank_key in rank_keys
    )
    token_leaders = prefix_index.groupBy("token").agg(
        array(*leader_aggs).alias("leaders"), count("*").alias("groups")
    )
    leaders = _add_other_prefix(
        token_leaders.filter("groups > 1").select(
            "token", inline(array_distinct("leaders"))
        ),
        "token",
    )
    self_pairs = prefix_index.withColumns(
        {f"other_{name}": col(name) for name in ("node", "size", "reach")}
    )
    candidates = (
        lookup(prefix_index, leaders, ["token"], "inner")
        .unionByName(self_pairs)
        .filter("members > 1 OR node != other_node")
    )
    return (
        candidates.filter(_passes_filters(similarity))
        .select("group", "other_node")
        .distinct()
    )


def _is_in_indexing_prefix(similarity: Fraction) -> Column:
    """Check whether a token is early enough in the prefix to allow a match with a set of the same size.

    This always holds for the first shared token in the smaller of two matching sets, so tokens outside the indexing
    prefix need not be joined with each other. As a result, pages that share only boilerplate, whose shingles are the
    most frequent, are never paired.
    """
    return (
        col("reach") * similarity.denominator
        >= (2 * col("size") - col("reach")) * similarity.numerator
    )


def _find_cross_component_groups(
    prefix_index: DataFrame, parts: DataFrame, similarity: Fraction
) -> DataFrame:
    """Find the (``group``, ``other_group``) pairs, including self-pairs, that could connect two components.

    Each group gets a ``side`` key: its component, or a unique key if it spans several. A token's groups are
    pre-aggregated by ``side`` to avoid joining groups within the same component.
    """
    is_split = count("*") > 1
    side = named_struct(
        is_split=is_split,
        name=when(is_split, col("group")).otherwise(F.min("component")),
    )
    index_with_side = lookup(
        prefix_index, parts.groupBy("group").agg(side.alias("side")), ["group"], "inner"
    )
    index_with_side = store(
        index_with_side.select("token", "group", "side", "size", "reach")
    )
    side_bounds = index_with_side.groupBy("token", "side").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    side_candidates = lookup(
        index_with_side.filter(_is_in_indexing_prefix(similarity)),
        _add_other_prefix(side_bounds, "token"),
        ["token"],
        "inner",
    )
    side_candidates = side_candidates.filter(
        "side != other_side OR side.is_split"
    ).filter(_passes_filters(similarity))
    candidates = lookup(
        side_candidates.drop("other_size", "other_reach"),
        _add_other_prefix(index_with_side, "token"),
        ["token", "other_side"],
        "inner",
    )
    return _filter_group_pairs(candidates, similarity)


def _filter_group_pairs(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the distinct group pairs that pass the filters for at least one token, with the smaller sets first."""
    ordered_pairs = candidates.filter(
        "size < other_size OR size = other_size AND group <= other_group"
    )
    return (
        ordered_pairs.filter(_passes_filters(similarity))
        .select("group", "other_group")
        .distinct()
    )


def _expand_to_part_pairs(group_pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Expand group pairs into (``part``, ``other_part``) pairs that belong to different components."""
    pairs = group_pairs.join(parts, "group").join(
        _add_other_prefix(parts), "other_group"
    )
    cross_component = pairs.filter(
        "IF(group = other_group, component < other_component, component != other_component)"
    )
    return cross_component.select("part", "other_part")


def _verify(
    pairs: DataFrame, sets: DataFrame, unit: str, other_unit: str, similarity: Fraction
) -> DataFrame:
    """Expand candidates keyed by ``unit`` and ``other_unit`` into set pairs and keep those that meet the threshold."""
    left_sets, right_sets = (
        sets.select(*dict.fromkeys([name, "node", "size", "shared"]))
        for name in (unit, other_unit)
    )
    expanded = lookup(
        left_sets,
        pairs.withColumnRenamed(f"other_{other_unit}", "partner"),
        [unit],
        "inner",
    )
    right_sets = _add_other_prefix(right_sets).withColumn(
        "name", col(f"other_{other_unit}")
    )
    set_pairs = lookup(expanded, right_sets, {"name": "partner"}, "inner")
    return set_pairs.filter(
        bind(
            _intersection_size(), lambda overlap: _meets_threshold(similarity, overlap)
        )
    )


def _intersection_size() -> Column:
    return size(array_intersect("shared", "other_shared"))
