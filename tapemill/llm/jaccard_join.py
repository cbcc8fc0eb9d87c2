"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Equivalent sets are deduplicated into one *node*. Similar nodes form a *family*, which is partitioned into *groups*
   of bounded size.
2. The matrix records which groups contain which shingles. It is stored by column, as each group's shingle union. Its
   rows for rare shingles also serve as an inverted index from a node to its few candidate groups.
3. A node's overlap with a group's union is an upper bound on its overlap with every member.
4. A node is compared exactly with a group's members only if that bound meets the threshold.

Comparing a group yields link counts and a spanning forest, never the full list of pairs. Unless link counts are
requested, nodes in large near-duplicate clusters are first linked to representative members, and nodes connected
this way are not compared again.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapemill.functions.numeric import null_to_zero
from tapemill.llm.batches import spark_schema
from tapemill.llm.set_groups import (
    MATCHES_SCHEMA,
    PROBES_SCHEMA,
    open_group,
    qualifying,
    meets_jaccard_threshold,
)
from tapemill.llm.shingle_sets import ranked_shingle_sets
from tapemill.operators.components import connected_components
from tapemill.operators.ranking import top_n_per_group
from tapemill.operators.staging import broadcast_if_small, materialize, stage

GROUP_LOAD = 2**19

# Fixed overhead added to each node's shingle count, which also caps the number of nodes per group.
_NODE_LOAD = 512
_TYPICAL_MEMBERS = 32
# A matrix row lists at most this many of a family's groups; above the limit, it matches all of them.
_LISTED_PARTS = 8
# Several lookup tables are in memory at once, so each gets only a fraction of the usual broadcast threshold.
_LOOKUP_BYTES = 2**22
_GROUP = ["family", "part"]


def _prepare_totals_for_join(totals: DataFrame) -> DataFrame:
    """Stage aggregates for a join and broadcast them if small. Without staging, Spark cannot split a skewed key."""
    return broadcast_if_small(stage(totals, "shingle-totals"), _LOOKUP_BYTES)


def _build_nodes(sets_df: DataFrame) -> DataFrame:
    """Return one row per node that may have a match, identified by its minimum ``doc_id``, with a ``copies`` count."""
    linkable = sets_df.filter(col("family").isNotNull() & col("doc_id").isNotNull())
    return (
        linkable.groupBy(
            "digest", "family", "second_family", "n_shingles", "n_probes", "n_edits"
        )
        .agg(
            struct(F.min("doc_id").alias("doc_id"), "digest").alias("node"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
        .drop("digest")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: Fraction
    group_load: int

    def tie_crowds(self, nodes: DataFrame) -> DataFrame:
        """Match the nodes of each multi-group family against its representatives, the nodes with the fewest edits.

        An edit can change a node's min-hash, so nodes also probe their second family to keep a cluster connected.
        """
        exploded = nodes.withColumn(
            "family", explode(array_distinct(array("family", "second_family")))
        )
        large_families = (
            exploded.groupBy("family")
            .agg(self._parts_needed().alias("parts"))
            .filter("parts > 1")
        )
        probes = exploded.join(
            _prepare_totals_for_join(large_families), "family", "semi"
        ).withColumn("part", lit(0).cast("long"))
        probes = materialize(probes.select(*PROBES_SCHEMA.names, "n_edits"))
        representatives = top_n_per_group(
            probes, ["family"], ["n_edits", "node"], _TYPICAL_MEMBERS
        )
        targets = nodes.drop("family").join(
            _prepare_totals_for_join(representatives.select("node", *_GROUP)), "node"
        )
        return self._in_tiles(probes, nodes, targets, open_group, MATCHES_SCHEMA)

    def find_links(self, nodes: DataFrame) -> DataFrame:
        """Find all links between nodes, skipping pairs within a family already marked as ``connected``."""
        families = nodes.groupBy("family").agg(
            self._parts_needed().alias("parts"), count("*").alias("relatives")
        )
        members = nodes.join(_prepare_totals_for_join(families), "family").withColumn(
            "part", pmod(F.hash("node"), "parts")
        )
        candidates = materialize(self._groups_in_reach(members))

        candidate_members = members.join(
            _prepare_totals_for_join(candidates.select(_GROUP).distinct()),
            _GROUP,
            "semi",
        )
        union = sort_array(array_distinct(flatten(collect_list("shingles"))))
        group_unions = candidate_members.groupBy(_GROUP).agg(union.alias("shingles"))
        filtered_probes = self._in_tiles(
            candidates, nodes, group_unions, qualifying, PROBES_SCHEMA
        )

        intra_group_probes = members.filter("relatives > 1 AND NOT connected").select(
            *PROBES_SCHEMA.names
        )
        return self._in_tiles(
            materialize(filtered_probes.unionByName(intra_group_probes)),
            nodes,
            members,
            open_group,
            MATCHES_SCHEMA,
        )

    def _parts_needed(self) -> Column:
        return least(
            ceil(F.sum(col("n_shingles") + _NODE_LOAD) / self.group_load), count("*")
        )

    def _groups_in_reach(self, members: DataFrame) -> DataFrame:
        """Return each node's candidate groups: later groups in its own family, and groups in larger families.

        Uses prefix filtering: the rarest shingle shared by two matching nodes is a probe of both, and no shingle
        ranked before it in either node is shared.
        """
        probes = members.select(
            "*",
            posexplode(F.slice("shingles", 1, col("n_probes"))).alias(
                "rank", "shingle"
            ),
        )
        probes = probes.withColumn(
            "rest", (size("shingles") - col("rank")).cast("long")
        )
        inverted_index = probes.groupBy("shingle", "family", "parts").agg(
            F.max("rest").alias("most_rest"),
            F.min("n_shingles").alias("smallest"),
            F.min(col("n_shingles") - col("rest")).alias("fewest_before"),
            when(size(collect_set("part")) <= _LISTED_PARTS, collect_set("part")).alias(
                "listed"
            ),
        )
        family_sort_key = struct("parts", "family")
        hits = probes.select(
            "shingle", "node", "n_shingles", "rest", family_sort_key.alias("home")
        )
        max_overlap = least("rest", "most_rest")
        min_union_size = col("n_shingles") + greatest(
            col("smallest") - max_overlap, "fewest_before"
        )
        hits = hits.join(_prepare_totals_for_join(inverted_index), "shingle").filter(
            col("home") < family_sort_key
        )
        hits = hits.filter(
            meets_jaccard_threshold(max_overlap, min_union_size, self.threshold)
        )

        probe_cols = ["node", "n_shingles", "family"]
        last_part = col("parts") - 1
        cross_family = hits.select(*probe_cols, "parts", "listed").distinct()
        cross_family = cross_family.select(
            *probe_cols,
            explode(coalesce("listed", sequence(lit(0), last_part))).alias("part")
        )
        same_family = members.filter(~col("connected") & (col("part") < last_part))
        same_family = same_family.select(
            *probe_cols, explode(sequence(col("part") + 1, last_part)).alias("part")
        )
        return cross_family.distinct().unionByName(same_family)

    def _in_tiles(
        self,
        probes: DataFrame,
        nodes: DataFrame,
        targets: DataFrame,
        compare: Callable[[pa.Table, pa.Table, Fraction], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Split each group's probes into bounded tiles and ``compare`` each tile with the group's ``targets``."""
        tile_counts = _prepare_totals_for_join(
            probes.groupBy(_GROUP).agg(self._parts_needed().alias("tiles"))
        )
        threshold = self.threshold
        tiled_probes = probes.join(tile_counts, _GROUP).withColumn(
            "tile", pmod(xxhash64("node"), "tiles")
        )
        probe_nodes = tiled_probes.join(
            nodes.select("node", "copies", "shingles"), "node"
        )
        targets = targets.join(tile_counts, _GROUP).withColumn(
            "tile", explode(sequence(lit(0), col("tiles") - 1))
        )
        # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
        left, right = (
            df.toDF(*df.columns).groupBy(*_GROUP, "tile")
            for df in (probe_nodes, targets)
        )
        return left.cogroup(right).applyInArrow(
            lambda probe_rows, target_rows: (
                compare(probe_rows, target_rows, threshold)
                if len(probe_rows) and len(target_rows)
                else schema.empty_table()
            ),
            spark_schema(schema),
        )


def _extract_edges(matches: DataFrame) -> DataFrame:
    return matches.filter(col("node") != col("other")).select("node", "other")


def _find_components(nodes: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Return the ``component`` of every linked ``node``. Each first-pass component becomes its own family."""
    initial_components = connected_components(
        stage(_extract_edges(search.tie_crowds(nodes)), "shingle-ties")
    )
    is_connected = col("component").isNotNull()
    family = when(is_connected, xxhash64("component")).otherwise(col("family"))
    regrouped = nodes.join(
        _prepare_totals_for_join(initial_components), "node", "left"
    ).withColumns({"connected": is_connected, "family": family})
    edges = _extract_edges(search.find_links(regrouped)).union(
        initial_components.select("node", "component")
    )
    return connected_components(stage(edges, "shingle-links"))


def _find_components_with_link_counts(
    nodes: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Return the ``component`` of every linked ``node`` and its number of ``links`` to documents in other nodes."""
    matches = stage(
        search.find_links(nodes.withColumn("connected", lit(False))), "shingle-links"
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    return connected_components(_extract_edges(matches)).join(link_counts, "node")


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    group_load: int = GROUP_LOAD,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A-Z is lowercased and words are split on ASCII whitespace; shingles are compared by 64-bit hash. A text with
    fewer than ``shingle_words`` words is a single shingle. ``group_load`` is the approximate number of shingles that
    one side of a comparison holds in memory; it does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the row's
    connected component) and ``text_hash`` (the text's ``xxhash64``, which distinguishes rows that share an id).
    ``count_links`` adds ``n_links``, the number of directly linked rows; its runtime is quadratic in the size of the
    largest cluster of distinct near-duplicates.

    Rows that share an id, including duplicate rows, are treated as separate documents. Rows with a null text, no words
    or a null ``doc_id`` are never linked. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    search = _SimilaritySearch(Fraction(threshold).limit_denominator(10**6), group_load)
    sets_df = stage(
        ranked_shingle_sets(docs, shingle_words, search.threshold), "shingle-sets"
    )
    nodes = stage(_build_nodes(sets_df), "shingle-nodes")
    components = (
        _find_components_with_link_counts if count_links else _find_components
    )(nodes, search)

    overlap = size("shingles").cast("long")
    copies_match = meets_jaccard_threshold(
        overlap, 2 * col("n_shingles") - overlap, search.threshold
    )
    nodes = nodes.select(
        "node", when(copies_match, col("copies") - 1).otherwise(0).alias("inner_links")
    )
    linked_nodes = nodes.join(components, "node", "left").filter(
        "inner_links > 0 OR component IS NOT NULL"
    )
    clustered = sets_df.join(
        linked_nodes,
        (col("digest") == col("node.digest")) & col("doc_id").isNotNull(),
        "left",
    )
    component_id = coalesce("component.doc_id", "node.doc_id", "doc_id").alias(
        "component_id"
    )
    n_links = (null_to_zero("inner_links") + null_to_zero("links")).alias("n_links")
    return clustered.select(
        "doc_id", "n_shingles", component_id, "text_hash", *[n_links] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each ``near_duplicate_classes`` cluster, with all columns.

    Unlinked rows are kept. Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    key_cols = ["doc_id", "text_hash"]
    duplicates = (
        near_duplicate_classes(docs, shingle_words, threshold)
        .filter("component_id < doc_id")
        .select(key_cols)
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return (
        keyed_docs.join(duplicates, key_cols, "anti")
        .dropDuplicates(key_cols)
        .select("row.*")
    )
