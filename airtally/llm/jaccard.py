"""Exact Jaccard similarity self-join of documents, based on word shingles.

1. Deduplicate identical shingle sets, and filter out sets that cannot match any other.
2. Count shingle frequencies over the remaining sets, and sort each set from rare to frequent.
3. Apply prefix filtering: similar sets must share a shingle in their prefixes. A shingle's *leader*
   is the smallest id of any set containing it, and each set is assigned to the group of every
   leader in its prefix. Near duplicates have few distinct leaders, so a set is shuffled a few times
   rather than once per shingle.
4. Partition each group into blocks of bounded size. Each task, or *tile*, indexes one block in a
   prefix tree and probes it with another. It emits a spanning forest and link counts rather than
   the matching pairs.
5. Compute the connected components of these forests to get the near-duplicate clusters.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.components import find_connected_components
from airtally.llm.frames import hash_bucket, deduplicate_by_key, spare_name
from airtally.llm.set_trie import SetBlock, find_similar_sets
from airtally.llm.shingles import (
    FINGERPRINT_COLUMNS,
    SimilaritySettings,
    prefilter_candidates,
    build_shingle_postings,
)
from airtally.llm.skew import skew_aware_join, salted_join
from airtally.operators.lookup import broadcast_if_small
from airtally.operators.ranking import top_n_per_group
from airtally.scratch import materialize, staged
from airtally.session import shuffle_partitions

BLOCK_SHINGLES = 500_000

# Fixed cost added to each set's shingle count. This also bounds the number of sets per block.
_SET_OVERHEAD = 128
_ANCHORS = 8
_HASH_BITS = 56
_TILE_KEYS = "leader", "indexed_block", "probe_block"
# An assignment maps a set to a tile and flags it as the index side, the probe side or both.
_TILE_ASSIGNMENT_COLUMNS = "id", *_TILE_KEYS, "is_indexed", "is_probe"


def similarity_classes(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    Two documents are linked if their similarity is at or above the threshold, and ``component_id``
    is the smallest id in the document's connected component.

    ``count_links`` adds ``n_links``, the number of other documents linked to each one. This compares
    every pair of blocks in a group of near duplicates, whereas computing only the components is
    linear in the group size. Exact duplicates add no cost in either mode.

    Text is split into words on ASCII whitespace, with only A to Z lowercased. A text that is null or
    has no words has an empty set and no links. Rows with a null id are dropped, duplicate ids are
    deduplicated to their smallest text, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = deduplicate_by_key(texts, "doc_id", "text")
    prefiltered = prefilter_candidates(texts, similarity)
    sets = _build_ordered_sets(texts, prefiltered.sets.filter("may_link"), similarity)
    forests = _TileJoin(sets, similarity.ratio, count_links, block_shingles).forests()

    roots = find_connected_components(
        forests.selectExpr("id AS source", "root AS target")
    )
    degrees = forests.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = materialize(
        prefiltered.sets.join(degrees, "id", "left")
        .filter("copies > 1 OR links IS NOT NULL")
        .join(roots.toDF("id", "root"), "id", "left")
        .selectExpr(
            *FINGERPRINT_COLUMNS,
            "nvl(root, id) AS root",
            "copies - 1 + nvl(links, 0) AS links",
        )
    )
    result = skew_aware_join(
        prefiltered.documents, clusters, FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(root, doc_id) AS component_id",
        "nvl(links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id are deduplicated. Rows with a null id can't be identified and are all kept.
    """
    clusters = similarity_classes(documents, similarity, count_links=False)
    duplicate_id_col = spare_name("later")
    duplicate_ids = materialize(
        clusters.filter("doc_id != component_id")
        .select("doc_id")
        .toDF(duplicate_id_col)
    )
    deduplicated = deduplicate_by_key(documents, "doc_id", "text").join(
        broadcast_if_small(duplicate_ids),
        F.col("doc_id") == F.col(duplicate_id_col),
        "anti",
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _build_ordered_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each set's shared ``elements`` in global order, and the ``leaders`` of its prefix.

    An element packs a frequency bucket into the high byte and the shingle hash into the remaining
    bits, so elements sort from rare to frequent. Shingles unique to one set would sort first and
    are omitted.
    """
    candidate_ids = broadcast_if_small(candidates.selectExpr("id AS doc_id"))
    postings = build_shingle_postings(
        texts.join(candidate_ids, "doc_id", "semi"), similarity.width
    )
    shingle_counts = postings.groupBy("gram").agg(
        F.count("*").alias("count"), F.min("id").alias("leader")
    )
    frequency_bits = F.shiftleft(F.floor(2 * F.log2("count")), _HASH_BITS)
    element = frequency_bits + F.shiftrightunsigned("gram", 64 - _HASH_BITS)
    numerator, denominator = similarity.ratio.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator} - 1) DIV {denominator}")
    with staged(
        texts.sparkSession, shingle_counts.filter("count > 1")
    ) as shared_shingles:
        return materialize(
            salted_join(postings, shared_shingles, ["gram"], counts=shared_shingles)
            .select("id", F.struct(element.alias("element"), "leader").alias("entry"))
            .repartition("id")
            .groupBy("id")
            .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
            .join(candidates.select("id", "size", "copies"), "id")
            .withColumn("prefix", (F.size("entries") - min_overlap + 1).cast("int"))
            .filter("prefix > 0")
            .selectExpr(
                *("id", "size", "copies"),
                "entries.element AS elements",
                "slice(entries.leader, 1, prefix) AS leaders",
            )
        )


class _TileJoin:
    """Partitions each group's ordered sets into tiles and runs the similarity join per tile."""

    def __init__(
        self, sets: DataFrame, threshold: Fraction, counts: bool, block_shingles: int
    ):
        self._sets = sets
        self._threshold = threshold
        self._counts = counts
        self._block_shingles = block_shingles

    def forests(self) -> DataFrame:
        """Return each linked set's ``id``, ``root`` (smallest reachable id) and ``links`` per tile.

        Each block is self-joined first. When links are not counted, the group's few smallest-id
        sets are also replicated to every block as anchors, which connects most sets to the same
        root. Those sets are already in one component, so only the remaining outliers need to be
        compared with the other blocks.
        """
        weight = (F.size("elements") + _SET_OVERHEAD).alias("weight")
        leader = F.explode(F.array_distinct("leaders")).alias("leader")
        members = self._sets.select("id", weight, leader)
        groups = materialize(self._block_counts(members).filter("members > 1"))
        members = materialize(self._dealt(members, groups))

        block_members = members.select("leader", "id", "block")
        multi_block = members.filter("blocks > 1")
        if not self._counts:
            anchor_sets = top_n_per_group(multi_block, ["leader"], ["id"], _ANCHORS)
            anchors = anchor_sets.select(
                "leader", "id", F.explode(_index_range("blocks"))
            )
            block_members = block_members.union(anchors).distinct()
        assignments = block_members.selectExpr(
            "id", "leader", "block", "block", "true", "true"
        ).toDF(*_TILE_ASSIGNMENT_COLUMNS)
        within = self._joined(assignments)
        if multi_block.isEmpty():
            return within
        assignments = (
            self._pairs_of_blocks(multi_block)
            if self._counts
            else self._strays(multi_block, within)
        )
        return within.union(self._joined(assignments))

    def _block_counts(self, members: DataFrame) -> DataFrame:
        num_blocks = F.least(
            F.ceil(F.sum("weight") / self._block_shingles), F.count("*")
        )
        return members.groupBy("leader").agg(
            F.count("*").alias("members"), num_blocks.cast("int").alias("blocks")
        )

    @staticmethod
    def _dealt(members: DataFrame, groups: DataFrame) -> DataFrame:
        joined = skew_aware_join(members, groups, ["leader"])
        return joined.withColumn("block", hash_bucket("id", F.col("blocks")))

    @staticmethod
    def _pairs_of_blocks(members: DataFrame) -> DataFrame:
        """Return tile assignments that pair each block with every later block in its group."""
        replicated = members.withColumn("other", F.explode(_index_range("blocks")))
        return _opposite_seats(
            replicated.filter("block < other"), replicated.filter("block > other")
        )

    def _strays(self, members: DataFrame, within: DataFrame) -> DataFrame:
        """Return tile assignments that pair blocks of outliers with every block in their group.

        Outliers are the sets that ``within`` does not connect to their group's most common root.
        """
        most_common_root = F.expr("max_by(root, struct(count, root)) AS root")
        roots = (
            within.groupBy("leader", "root")
            .count()
            .groupBy("leader")
            .agg(most_common_root)
        )
        connected = skew_aware_join(within, materialize(roots), ["leader", "root"])
        outliers = members.join(connected, ["leader", "id"], "anti")
        outliers = materialize(outliers.select("leader", "id", "weight"))
        outlier_groups = materialize(self._block_counts(outliers))

        def replicate_per_block(df: DataFrame, other_df: DataFrame) -> DataFrame:
            block_counts = materialize(
                other_df.selectExpr("leader", "blocks AS others").distinct()
            )
            joined = skew_aware_join(df, block_counts, ["leader"])
            return joined.withColumn("other", F.explode(_index_range("others")))

        outlier_blocks = self._dealt(outliers, outlier_groups)
        return _opposite_seats(
            replicate_per_block(outlier_blocks, members),
            replicate_per_block(members, outlier_groups),
        )

    def _joined(self, assignments: DataFrame) -> DataFrame:
        threshold = self._threshold
        count_links = self._counts

        def join_tile(tile: pa.Table) -> pa.Table:
            return _build_tile_spanning_forest(tile, threshold, count_links)

        prefix = F.slice("elements", 1, F.size("leaders"))
        group_elements = F.filter(
            prefix, lambda _, i: F.col("leaders")[i] == F.col("leader")
        )
        return materialize(
            self._sets.join(broadcast_if_small(materialize(assignments)), "id")
            .withColumn("openers", group_elements)
            .drop("leaders")
            # Fix the partition count: near duplicates compress so well that AQE would over-coalesce.
            .repartition(shuffle_partitions(assignments.sparkSession), *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(join_tile, "leader long, id long, root long, links long")
        )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _opposite_seats(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Build index- and probe-side tile assignments from each set's ``block`` and ``other`` block."""
    index_side = indexed.selectExpr("id", "leader", "block", "other", "true", "false")
    probe_side = probes.selectExpr("id", "leader", "other", "block", "false", "true")
    return index_side.union(probe_side).toDF(*_TILE_ASSIGNMENT_COLUMNS)


def _build_tile_spanning_forest(
    tile: pa.Table, threshold: Fraction, counts: bool
) -> pa.Table:
    """Join the sets in one tile and return their spanning forest with link counts.

    A pair can occur in several groups, but is counted only in that of its smallest shared element.
    """
    tile = tile.sort_by("id")
    ids, sizes, copies = (tile[name].to_numpy() for name in ("id", "size", "copies"))
    end_offsets = np.cumsum(pc.list_value_length(tile["elements"]).to_numpy())
    sets = np.split(pc.list_flatten(tile["elements"]).to_numpy(), end_offsets[:-1])
    is_indexed = tile["is_indexed"].to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(tile["is_probe"].to_numpy())
    group_elements = pc.list_flatten(tile["openers"]).to_numpy() if counts else None

    roots = np.arange(len(ids))
    links = np.zeros(len(ids), np.int64)
    blocks = (
        SetBlock([sets[i] for i in side], sizes[side])
        for side in (indexed_rows, probe_rows)
    )
    for index_position, probe_positions in find_similar_sets(
        *blocks, threshold, group_elements
    ):
        row = indexed_rows[index_position]
        matches = probe_rows[probe_positions]
        # A pair of indexed sets is found in both directions, so keep only one of them.
        matches = matches[(matches > row) | ~is_indexed[matches]]
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    forest = pa.table(
        {"leader": tile["leader"], "id": ids, "root": ids[roots], "links": links}
    )
    return forest.filter(links > 0)
