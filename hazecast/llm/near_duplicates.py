"""Near-duplicate document clustering using LSH banding of DartMinHash signatures.

Documents that share an LSH bucket are candidates. Every edge is verified against the texts and no
candidate is skipped, but the pairs in a bucket are never enumerated:

1. Exact duplicates are collapsed to one representative.
2. A bucket too large for a tile is split by its members' rarest shingles (prefix filtering), which
   loses no edges. This separates documents that only share boilerplate, in linear time.
3. Each candidate is compared with its anchor, the most central document in its buckets. Matches are
   connected through the anchor, so a large cluster of near-duplicates costs linear time.
4. The remaining candidates that share a bucket are compared as matrix products in tiles of bounded
   size. Each tile emits only a spanning forest of its matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline_outer,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from hazecast.llm import darts
from hazecast.llm.arrays import mix64, iter_text_slices, to_list_array
from hazecast.llm.columns import text_or_empty
from hazecast.llm.components import find_connected_components
from hazecast.llm.joins import LookupTable
from hazecast.operators.skew import HotGroups, salted_join
from hazecast.session import materialize, repartition_across_cores

# Per-document overhead added when sizing tiles, which also bounds the document count per tile.
_DOCUMENT_BYTES = 2048

_ROUNDING = 1e-6


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters texts whose weighted Jaccard similarity on word shingles is at least ``threshold``.

    ``weighting`` sets the weight of a repeated shingle: 1 (``binary``), 1 + log10 of its count
    (``log``) or its count (``count``). With the default bands, the false negative rate at the
    threshold is three in a million. ``tile_bytes`` is the target text size on each side of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: str = "log"
    bands: int = 32
    band_rows: int = 5
    tile_bytes: int = 2 << 20
    seed: int = 0

    def classify(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add ``class_id``, the smallest integer id in the document's near-duplicate cluster.

        Texts are lower-cased, split on whitespace and never truncated. A text shorter than one
        shingle matches only texts with the same words; null, empty and blank texts form one
        cluster. Rows that share an id share a cluster. Rows with a null id are excluded from
        matching and get a null ``class_id``.
        """
        ids = col(doc_id).cast("long")
        texts = docs.select(
            ids.alias("node"), text_or_empty(text).alias("text")
        ).dropna()
        clustered = find_connected_components(self._links(texts)).attach(
            docs, ids, "class_id"
        )
        return clustered.withColumn("class_id", coalesce("class_id", ids))

    def deduplicate(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the rows, unchanged, that have the smallest id in their cluster or a null id.

        Rows with the same id and text are reduced to one. That step shuffles only duplicate ids.
        """
        packed = docs.select(doc_id, text, struct("*")).toDF("doc_id", "text", "row")
        deduped = self.classify(packed).filter("doc_id <=> class_id")
        duplicate_ids = LookupTable(
            packed.groupBy("doc_id").count().filter("count > 1"), "doc_id", "count"
        )
        if duplicate_ids.size:
            deduped = duplicate_ids.attach(deduped, "doc_id", "repeats")
            duplicate_groups = deduped.filter("repeats > 1").groupBy("doc_id", "text")
            representatives = duplicate_groups.agg(
                min_by("row", to_json("row")).alias("row")
            )
            deduped = (
                deduped.filter("repeats IS NULL")
                .select("row")
                .union(representatives.select("row"))
            )
        return deduped.select("row.*")

    def _buckets(self, text: str) -> Column:
        @arrow_udf("array<long>")
        def compute_buckets(texts: pa.Array) -> pa.Array:
            keys = np.empty((len(texts), self.bands), np.uint64)
            for chunk in iter_text_slices(texts):
                bags = darts.shingle(texts[chunk], self.shingle_words, self.weighting)
                signatures = darts.compute_minhash_signatures(
                    bags, self.bands * self.band_rows, self.seed
                )
                keys[chunk] = (
                    mix64(signatures)
                    .reshape(-1, self.bands, self.band_rows)
                    .sum(axis=2)
                )
            return to_list_array(
                keys.view(np.int64).ravel(), np.full(len(texts), self.bands)
            )

        return compute_buckets(text)

    def _links(self, texts: DataFrame) -> DataFrame:
        """Return enough edges between similar documents to connect every cluster."""
        digest = unhex(sha2("text", 256)).alias("digest")
        sketches = materialize(
            texts.select("node", digest, self._buckets("text").alias("buckets"))
        )
        min_node = F.min("node").alias("first")
        duplicate_digests = (
            sketches.groupBy("digest")
            .agg(min_node, count("*").alias("n"))
            .filter("n > 1")
        )
        sketches = LookupTable(duplicate_digests, "digest", "first").attach(
            sketches, "digest", "first"
        )
        exact_edges = sketches.filter("node > first").select("node", "first")
        distinct = sketches.filter("first IS NULL OR first = node")
        memberships = _filter_shared_buckets(
            distinct.select("node", explode("buckets").alias("bucket"))
        )
        memberships = self._split_crowds(memberships, texts)

        candidates = (
            _anchors(memberships)
            .attach(texts, "node", "anchor")
            .filter("anchor IS NOT NULL")
        )
        candidates = materialize(candidates)
        anchors = candidates.selectExpr("anchor", "anchor AS node").distinct()
        non_anchors = candidates.select("anchor", "node").filter("node <> anchor")
        anchor_edges = materialize(self._compare(candidates, anchors, non_anchors))

        with_matches = LookupTable(anchor_edges.distinct(), "guest", "host").attach(
            candidates, "node", "host"
        )
        group_key = expr(
            "struct(host IS NULL AND node <> anchor AS loose, anchor) AS family"
        )
        anchor_groups = LookupTable(
            with_matches.select("node", group_key).distinct(), "node", "family"
        )
        members = anchor_groups.table.select("value", "key")
        remaining_edges = self._compare(
            candidates, members, _get_pending_comparisons(memberships, anchor_groups)
        )
        return exact_edges.union(anchor_edges).union(remaining_edges)

    def _split_crowds(self, seats: DataFrame, texts: DataFrame) -> DataFrame:
        """Replace buckets larger than a tile with one bucket per rare shingle of their members.

        ``seats`` holds the bucket memberships. This is prefix filtering: with shingles ordered
        rarest first, the intersection of two texts lies at or after their first shared shingle.
        If they are similar, each must have at least ``threshold`` of its total weight remaining
        at that shingle (Chaudhuri, Ganti and Kaushik 2006).
        """
        is_oversized = col("crowd") > self.tile_bytes // _DOCUMENT_BYTES
        members = LookupTable(
            seats.filter(is_oversized).groupBy("node").count(), "node", "count"
        )
        if not members.size:
            return seats

        @arrow_udf("array<struct<bucket long, share double>>")
        def extract_shingles(batch: pa.Array) -> pa.Array:
            list_arrays = []
            for chunk in iter_text_slices(batch):
                bags = darts.shingle(batch[chunk], self.shingle_words, self.weighting)
                fields = (
                    bags.shingles.view(np.int64),
                    bags.weights / bags.totals()[bags.owners],
                )
                entries = pa.StructArray.from_arrays(fields, ["bucket", "share"])
                list_arrays.append(to_list_array(entries, np.bincount(bags.owners)))
            return pa.concat_arrays(list_arrays)

        member_texts = members.attach(texts, "node", "buckets").dropna()
        text_hash = xxhash64("text").alias("version")
        shingles = materialize(
            member_texts.select(
                "node", text_hash, inline_outer(extract_shingles("text"))
            )
        )
        doc_frequencies = LookupTable(
            shingles.groupBy("bucket").count().filter("count > 1"), "bucket", "count"
        )
        frequency_window = Window.partitionBy("node", "version").orderBy(
            desc("uses"), "bucket"
        )
        remaining_weight = F.sum("share").over(frequency_window)
        ranked = doc_frequencies.attach(shingles, "bucket", "uses").withColumn(
            "to_go", remaining_weight
        )
        prefixes = ranked.filter(f"uses > 1 AND to_go >= {self.threshold - _ROUNDING}")
        return seats.filter(~is_oversized).union(
            _filter_shared_buckets(prefixes.select("node", "bucket"))
        )

    def _compare(
        self, texts: DataFrame, references: DataFrame, queries: DataFrame
    ) -> DataFrame:
        """Return edges from queries (``guest``) to similar references (``host``) in the same group.

        Both tables hold ``group, node`` rows. Each group is split into a grid of tiles, with a row
        per block of references and a column per block of queries, so that no task holds more than
        one tile's text at a time.
        """
        sides = references.withColumn("hosting", lit(True)).union(
            queries.select("*", lit(False))
        )
        with_cost = texts.withColumn("cost", octet_length("text") + _DOCUMENT_BYTES)
        entries = materialize(sides.toDF("group", "node", "hosting")).join(
            with_cost, "node"
        )
        cost = col("cost")
        is_reference = col("hosting")

        def count_blocks(side_filter: Column) -> Column:
            return ceil(F.sum(when(side_filter, cost)) / self.tile_bytes)

        block_counts = count_blocks(is_reference).alias("rows"), count_blocks(
            ~is_reference
        ).alias("columns")
        grid_shapes = entries.groupBy("group").agg(*block_counts).dropna()
        grids = LookupTable(grid_shapes, "group", struct("rows", "columns"))
        replicated = grids.attach(entries, "group", "grid").selectExpr(
            "*",
            "pmod(xxhash64(node), if(hosting, grid.rows, grid.columns)) AS own",
            "explode(sequence(0, if(hosting, grid.columns, grid.rows) - 1)) AS across",
        )
        tile_id_expr = "if(hosting, own * grid.columns + across, across * grid.columns + own) AS tile"
        tiled = replicated.selectExpr("group", tile_id_expr, "hosting", "node", "text")
        tiles = repartition_across_cores(tiled, "group", "tile").groupBy(
            "group", "tile"
        )
        return tiles.applyInArrow(
            lambda tile: self._link_tile(tile), "guest long, host long"
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("hosting", "ascending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        num_queries = len(tile) - tile["hosting"].to_numpy().sum()
        bags = darts.shingle(tile["text"], self.shingle_words, self.weighting)
        edges = _find_spanning_edges(
            darts.compute_weighted_jaccard(bags, num_queries) >= self.threshold
        )
        return pa.table(
            {"guest": nodes[edges[:, 0]], "host": nodes[num_queries + edges[:, 1]]}
        )


def _find_spanning_edges(adjacency: np.ndarray) -> np.ndarray:
    """Return a spanning forest of a bipartite adjacency matrix as (row, column) pairs."""
    labels, edges = np.arange(adjacency.shape[1]), []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        components, first_idx = np.unique(labels[columns], return_index=True)
        edges += [(row, column) for column in columns[first_idx]]
        if len(components) > 1:
            labels[np.isin(labels, components)] = components[0]
    return np.array(edges, np.int64).reshape(-1, 2)


def _filter_shared_buckets(seats: DataFrame) -> DataFrame:
    """Drop singleton buckets from ``node, bucket`` memberships and add the bucket size as ``crowd``."""
    bucket_sizes = LookupTable(
        seats.groupBy("bucket").count().filter("count > 1"), "bucket", "count"
    )
    return materialize(
        bucket_sizes.attach(seats, "bucket", "crowd").filter("crowd IS NOT NULL")
    )


def _anchors(seats: DataFrame) -> LookupTable:
    """Map each candidate to its anchor: the member of its buckets with the largest total bucket size."""
    centrality = seats.groupBy("node").agg(
        struct(-F.sum("crowd"), "node").alias("rank")
    )
    ranked = LookupTable(centrality, "node", "rank").attach(seats, "node", "rank")
    bucket_anchors = LookupTable(
        ranked.groupBy("bucket").agg(F.min("rank").alias("rank")), "bucket", "rank"
    )
    node_anchors = (
        bucket_anchors.attach(seats, "bucket", "rank")
        .groupBy("node")
        .agg(F.min("rank").alias("rank"))
    )
    return LookupTable(node_anchors, "node", "rank.node")


def _get_pending_comparisons(seats: DataFrame, anchor_groups: LookupTable) -> DataFrame:
    """Return (group, node) pairs for the groups each candidate still has to be compared with.

    Each anchor has two groups (``family``): the documents that match it and those that do not
    (``loose``). When two groups share a bucket, nodes in the one with the larger key are compared
    against the other. Unmatched documents are also compared within their own group.
    """
    memberships = anchor_groups.attach(seats.select("node", "bucket"), "node", "family")
    bucket_groups = memberships.selectExpr("bucket", "family AS visited").distinct()
    pairs = salted_join(
        memberships, bucket_groups, HotGroups.measure(seats, ["bucket"]), ["node"]
    )
    pending = pairs.filter("visited < family OR (visited = family AND family.loose)")
    return pending.select("visited", "node").distinct()
