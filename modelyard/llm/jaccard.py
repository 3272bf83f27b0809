"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical shingle sets are deduplicated to one representative. Those that share prefix signatures (see
``signatures``) are candidates. A bitmap filter prunes most false positives, and every edge is verified on the full sets.

Clustering needs only a small subset of the edges. It first compares each signature's documents with one pivot, which
connects a near-duplicate cluster of any size in linear work. Only candidates still in different components are then
compared: pairwise in small buckets, and in large buckets using bounded-size tiles that return a spanning forest.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle width is a single shingle.
A null or blank text has no shingles and matches nothing. Rows with a null id are ignored, as are other columns.
Rows with the same id are deduplicated, keeping the text that sorts last. Empty input gives empty output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import alias_columns
from modelyard.llm.arrays import to_list_array
from modelyard.llm.components import connected_components
from modelyard.llm.rows import semi_join_ids, anti_join_ids
from modelyard.llm.signatures import (
    VOTES,
    JaccardSettings,
    min_symmetric_difference,
    order_shingles,
    shingle_sets,
    sign_texts,
)
from modelyard.llm.texts import annotate
from modelyard.operators.joins import lookup_join, salted_join
from modelyard.session import materialise

MAX_TILE_DOCUMENTS = 1_024

_SIGNATURE_SCHEMA = "size bigint, fingerprint binary, parity array<bigint>, signatures array<bigint>, limits array<int>"
_SHINGLES_PER_PRODUCT = 2_048


def find_similarity_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster by ``text``, returning each ``doc_id``, its ``n_shingles`` and its cluster's smallest id as ``component_id``."""
    join = _SimilarityJoin(docs, settings)
    pivot_components = connected_components(join.verified(join.pivot_pairs()))
    postings = _relabel(
        join.postings.withColumn("component", F.col("doc_id")),
        "component",
        pivot_components,
    )
    merged_components = connected_components(join.links_across(postings, spanning=True))
    membership = join.classes.select(
        "doc_id", *alias_columns(n_shingles="size", component_id="representative")
    )
    return _relabel(
        _relabel(membership, "component_id", pivot_components),
        "component_id",
        merged_components,
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all its columns and rows."""
    duplicate_ids = (
        find_similarity_groups(docs, settings)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return anti_join_ids(docs, duplicate_ids)


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (``left`` < ``right``) and a membership table to expand them.

    The membership table has each ``doc_id`` with its ``n_shingles``, its set's ``representative`` and ``n_links``, the
    number of other similar documents including exact duplicates. The pair count is quadratic in cluster size, so
    prefer ``find_similarity_groups`` when only the clusters are needed.
    """
    join = _SimilarityJoin(docs, settings)
    edges = join.links_across(
        join.postings.withColumn("component", F.col("doc_id")), spanning=False
    )
    pairs = materialise(
        edges.select(
            *alias_columns(left="least(left, right)", right="greatest(left, right)")
        ).distinct()
    )
    class_sizes = join.classes.groupBy("representative").agg(
        F.count("*").alias("reached")
    )
    symmetric_pairs = pairs.union(pairs.select("right", "left")).toDF(
        "owner", "representative"
    )
    neighbours = (
        lookup_join(symmetric_pairs, class_sizes, ["representative"])
        .select("owner", "reached")
        .union(class_sizes)
    )
    degrees = neighbours.groupBy(F.col("owner").alias("representative")).agg(
        *alias_columns(n_links="sum(reached) - 1")
    )
    membership = lookup_join(join.classes, degrees, ["representative"])
    return pairs, membership.select(
        "doc_id", F.col("size").alias("n_shingles"), "representative", "n_links"
    )


class _SimilarityJoin:
    """Materialised DataFrames shared by the steps of one similarity join.

    ``classes`` maps each ``doc_id`` to its shingle set's ``size`` and ``representative``. ``postings`` is an inverted
    index of the representatives' signatures that can still produce a match, each with its bucket's ``pivot``.
    """

    def __init__(self, docs: DataFrame, settings: JaccardSettings):
        self.docs = _deduplicate_by_doc_id(docs)
        self.settings = settings
        compute_signatures = partial(
            sign_texts, order_shingles(self.docs, settings), settings
        )
        signatures = materialise(
            annotate(self.docs, "text", _SIGNATURE_SCHEMA, compute_signatures).drop(
                "text"
            )
        )
        self.parities = signatures.select("doc_id", "size", "parity")

        fingerprints = signatures.select("doc_id", "size", "fingerprint")
        groups = (
            fingerprints.filter("size > 0")
            .groupBy("fingerprint")
            .agg(*alias_columns(first="min(doc_id)", rows="count(*)"))
        )
        classes = lookup_join(fingerprints, groups.filter("rows > 1"), ["fingerprint"])
        self.classes = materialise(
            classes.select(
                "doc_id",
                "size",
                *alias_columns(representative="coalesce(first, doc_id)"),
            )
        )

        duplicate_ids = self.classes.filter("doc_id != representative").select("doc_id")
        entries = F.inline(F.arrays_zip("signatures", "limits")).alias(
            "signature", "limit"
        )
        postings = anti_join_ids(signatures, duplicate_ids).select(
            "doc_id", "size", entries
        )
        buckets = materialise(_buckets(postings))
        shared_postings = salted_join(
            postings, buckets, ["signature"], "inner", sizes="members"
        )
        candidate_postings = shared_postings.filter(
            "`limit` >= least_size and size <= highest_limit"
        )
        self.postings = materialise(
            candidate_postings.select(*postings.columns, "pivot")
        )

    def pivot_pairs(self) -> DataFrame:
        """Return candidate pairs between each document and the pivots of its buckets."""
        non_pivots = self.postings.filter("doc_id != pivot")
        return self._promising(
            non_pivots.select("size", *alias_columns(left="doc_id", right="pivot"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Filter ``pairs`` to rows whose ``left`` and ``right`` documents meet the Jaccard threshold."""
        sets = self._sets(pairs.select(F.explode(F.array("left", "right"))))
        return self._similar(pairs, sets)

    def links_across(self, postings: DataFrame, spanning: bool) -> DataFrame:
        """Return edges between the postings' ``component`` values; if ``spanning``, only enough to preserve connectivity."""
        bucket_stats = postings.groupBy("signature").agg(
            *alias_columns(
                members="count(*)", lowest="min(component)", highest="max(component)"
            ),
            *alias_columns(
                family="coalesce(max(if(doc_id = pivot, component, null)), min(component))"
            ),
        )
        mixed_buckets = bucket_stats.filter("lowest < highest").select(
            "signature", "members", "family"
        )
        unresolved = materialise(
            salted_join(
                postings,
                materialise(mixed_buckets),
                ["signature"],
                "inner",
                sizes="members",
            )
        )
        is_small = F.col("members") <= self.settings.small_bucket
        pairs = self._promising(_bucket_pairs(unresolved.filter(is_small)))
        large_bucket_docs = materialise(
            unresolved.filter(~is_small)
            .select("family", "doc_id", "size", "component")
            .distinct()
        )

        sets = self._sets(
            pairs.select(F.explode(F.array("left", "right"))).union(
                large_bucket_docs.select("doc_id")
            )
        )
        compare_tile = partial(_tile_links, self.settings.percent, spanning)
        tiles = _tiles(large_bucket_docs, sets, self.settings.tile_shingles).groupBy(
            "family", "row", "column"
        )
        small_bucket_edges = self._similar(pairs, sets).select(
            "left_component", "right_component"
        )
        return tiles.applyInArrow(
            lambda tile: compare_tile(tile), "left bigint, right bigint"
        ).union(small_bucket_edges)

    def _promising(self, pairs: DataFrame) -> DataFrame:
        """Keep the candidate pairs that share enough signatures and pass the bitmap filter.

        ``pairs`` has one row per shared signature, with the ``size`` of either set.
        """
        columns = pairs.drop("size").columns
        percent = self.settings.percent
        pair_counts = pairs.groupBy(*columns).agg(
            *alias_columns(votes="count(*)", size="max(size)")
        )
        candidates = materialise(
            pair_counts.filter(
                f"votes >= {VOTES} or 100 * votes >= {percent} * size"
            ).select(*columns)
        )
        min_diff = min_symmetric_difference("left_parity", "right_parity")
        total_size = F.col("left_size") + F.col("right_size")
        passes_bitmap_filter = (100 + percent) * min_diff <= (
            100 - percent
        ) * total_size
        return materialise(
            _join_pair_documents(candidates, self.parities)
            .filter(passes_bitmap_filter)
            .select(*columns)
        )

    def _sets(self, doc_ids: DataFrame) -> DataFrame:
        """Recompute ``shingles`` from the text of the given documents only."""
        selected_docs = semi_join_ids(self.docs, doc_ids)
        sets = annotate(
            selected_docs,
            "text",
            "shingles array<bigint>",
            partial(_compute_shingle_column, self.settings.words),
        )
        return materialise(sets.drop("text"))

    def _similar(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        total_size = F.size("left_shingles").cast("bigint") + F.size("right_shingles")
        percent = self.settings.percent
        overlap = F.size(F.array_intersect("left_shingles", "right_shingles")).cast(
            "bigint"
        )
        return (
            _join_pair_documents(pairs, sets)
            .filter((100 + percent) * overlap >= percent * total_size)
            .select(*pairs.columns)
        )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one ``text`` per ``doc_id``. Ids are checked first to avoid shuffling texts when there are no duplicates."""
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id is not null"
    )
    if valid_docs.groupBy("doc_id").count().filter("count > 1").count():
        return materialise(
            valid_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
        )
    return valid_docs


def _join_pair_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join both documents' columns onto each pair. Only ``right`` can be a pivot (a hot key), so only that join is salted."""
    value_columns = documents.drop("doc_id").columns
    left, right = (
        documents.select("doc_id", *value_columns).toDF(
            side, *[f"{side}_{name}" for name in value_columns]
        )
        for side in ("left", "right")
    )
    return salted_join(
        pairs.join(left, "left"), right, ["right"], "inner", source=pairs
    )


def _buckets(postings: DataFrame) -> DataFrame:
    """Summarise signatures shared by multiple documents. The pivot is the document with the fewest rare shingles of its own."""
    # An integer score allows hash aggregation; hashing the id breaks ties consistently across buckets.
    centrality = F.expr(
        "shiftleft(`limit` * 1024L div size, 44) + shiftrightunsigned(xxhash64(doc_id), 20)"
    )
    return (
        postings.groupBy("signature")
        .agg(
            *alias_columns(
                members="count(*)", least_size="min(size)", highest_limit="max(`limit`)"
            ),
            F.max_by("doc_id", centrality).alias("pivot"),
        )
        .filter("members > 1")
    )


def _bucket_pairs(postings: DataFrame) -> DataFrame:
    """Generate the cross-component pairs in each bucket that pass the size filter. Buckets must be of bounded size."""
    buckets = postings.groupBy("signature").agg(
        *alias_columns(members="collect_set(struct(doc_id, size, `limit`, component))")
    )
    predicate = "one.doc_id < it.doc_id and one.component != it.component and one.size <= it.limit and it.size <= one.limit"
    pairs = buckets.selectExpr("members", "explode(members) as one").selectExpr(
        "one", f"explode(filter(members, it -> {predicate})) as other"
    )
    return pairs.select(
        *alias_columns(left="one.doc_id", right="other.doc_id", size="one.size"),
        *alias_columns(
            left_component="one.component", right_component="other.component"
        ),
    )


def _tiles(crowds: DataFrame, sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition large-bucket documents (``crowds``) into blocks per ``family``, and replicate each block to its tiles.

    A ``family`` groups all large buckets anchored on the same component. That component's documents are assigned to
    the last blocks, which are never compared with each other.
    """
    weight = (
        F.greatest("size", F.lit(tile_shingles // MAX_TILE_DOCUMENTS)) / tile_shingles
    )
    is_anchor = F.col("component") == F.col("family")
    block_counts = crowds.groupBy("family").agg(
        F.ceil(F.sum(F.when(~is_anchor, weight).otherwise(0))).alias("foreign_blocks"),
        F.ceil(F.sum(F.when(is_anchor, weight).otherwise(0))).alias("own_blocks"),
    )
    n_other_blocks = F.col("foreign_blocks")
    n_anchor_blocks = F.col("own_blocks")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        is_anchor, n_other_blocks + F.pmod(doc_hash, n_anchor_blocks)
    ).otherwise(F.pmod(doc_hash, n_other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_anchor, n_other_blocks).otherwise(n_other_blocks + n_anchor_blocks)
        - 1,
    )
    assigned_docs = (
        lookup_join(crowds, block_counts, ["family"])
        .join(sets, "doc_id")
        .withColumn("block", block)
    )
    return assigned_docs.withColumn("partner", F.explode(paired_blocks)).select(
        *["family", "block", "component", "shingles"],
        *alias_columns(row="least(block, partner)", column="greatest(block, partner)"),
    )


def _relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    joined = lookup_join(rows, components.toDF(column, "_moved"), [column])
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*rows.columns)


def _compute_shingle_column(width: int, texts: list[bytes]) -> dict:
    shingles, sizes = shingle_sets(texts, width)
    return {"shingles": to_list_array(shingles.view(np.int64), sizes)}


def _tile_links(percent: int, spanning: bool, tile: pa.Table) -> pa.Table:
    """Compare the two blocks of a tile by multiplying their incidence matrices."""
    blocks = [
        tile.filter(tile["block"].to_numpy() == tile[axis].to_numpy())
        for axis in ("row", "column")
    ]
    sets = [block["shingles"].combine_chunks() for block in blocks]
    overlap = np.zeros([len(block) for block in blocks], np.int64)
    common = np.intersect1d(*[block_sets.flatten().to_numpy() for block_sets in sets])
    for left_matrix, right_matrix in zip(
        *[_incidence_blocks(block_sets, common) for block_sets in sets]
    ):
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)

    total_size = np.add.outer(
        *[block_sets.value_lengths().to_numpy().astype(np.int64) for block_sets in sets]
    )
    match_indices = np.nonzero((100 + percent) * overlap >= percent * total_size)
    left, right = (
        block["component"].to_numpy()[indices]
        for block, indices in zip(blocks, match_indices)
    )
    if spanning:
        left, right = _spanning_forest(left, right)
    return pa.table({"left": left, "right": right}).filter(left != right)


def _incidence_blocks(sets: pa.ListArray, common: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` by ``common`` shingles, in column chunks of bounded width."""
    shingles = sets.flatten().to_numpy()
    set_indices = sets.value_parent_indices().to_numpy()
    is_common = np.isin(shingles, common)
    chunk_ids, columns = np.divmod(
        np.searchsorted(common, shingles[is_common]), _SHINGLES_PER_PRODUCT
    )
    set_indices = set_indices[is_common]
    for chunk_id, start in enumerate(range(0, len(common), _SHINGLES_PER_PRODUCT)):
        matrix = np.zeros(
            (len(sets), min(len(common) - start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        matrix[set_indices[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        yield matrix


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each node to the smallest node in its connected component."""
    nodes, edges = np.unique([left, right], return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]
