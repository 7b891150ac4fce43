"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Identical texts collapse into one node. Nodes whose signatures match in a band share a *bucket*,
and are linked if their exact similarity reaches the threshold. Candidate pairs are never stored:
texts are compared in *tiles* of bounded size, which emit only the links that merge two components.

The first pass assigns each text to one tile, along with its hub: the lowest node it shares a bucket
with. This connects a group of near duplicates in linear time, regardless of its size. The second
pass compares the members of buckets that still span multiple components.

Variants of one text that fall below the threshold would make that pass quadratic, so nodes in
*hot* buckets go through an exact prefix filter. They are compared with the most typical text of
their group in the first pass, and with the few texts that share a rare shingle in the second. Only
nodes that may have other matches are compared with their entire buckets, so no link is lost.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from skygauge.llm import frames, probminhash
from skygauge.llm.prefix_filter import prefix_buckets
from skygauge.llm.words import text_bytes
from skygauge.session import IntermediateTables

_TEXTS_PER_CHUNK = 512
_NODES_PER_BRIDGE = 32
_ESTIMATE_MARGIN_STDDEVS = 4.5

# Buckets with more nodes than this are considered hot.
_CROWD = 64
# A shingle is rare, and gets its own tile, if it covers at most this fraction of a hot bucket.
_RARE_FRACTION = 1 / 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is 1 in 10,000 exactly at the threshold, and under
    1 in a million at 0.85. ``chunk_bytes`` is about half the text size of a tile.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    chunk_bytes: int = 1 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band_size


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each input row.

    A cluster is a connected component of linked texts. Its smallest ``doc_id`` (nulls last) is the
    ``class_id`` and the document kept. Duplicate rows get the same result. Words are compared
    without normalisation. Texts shorter than a shingle match only texts with the same words, so
    null, empty and blank texts form one cluster.
    """
    rows = frames.select_id_and_text(documents)
    return (
        rows.select("doc_id", frames.fingerprint("text").alias("digest"))
        .join(_cluster_texts(rows, config), "digest")
        .select("doc_id", "class_id", _is_representative("doc_id").alias("kept"))
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster found by :func:`find_near_duplicates`."""
    clusters = _cluster_texts(frames.select_id_and_text(documents), config)
    rows = frames.wrap_documents(documents, digest=frames.fingerprint("text"))
    deduplicated = frames.deduplicate_by_key(rows, "digest")
    return (
        deduplicated.join(clusters, "digest")
        .filter(_is_representative("document.doc_id"))
        .select("document.*")
    )


def _is_representative(doc_id: str) -> Column:
    return col("leads") & col(doc_id).eqNullSafe(col("class_id"))


def _cluster_texts(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each text ``digest`` to its ``class_id``; ``leads`` flags the cluster representative."""
    rows = rows.withColumn("digest", frames.fingerprint("text"))
    with IntermediateTables() as tables:
        nodes = tables.write(_compute_sketches(rows, config))
        members = _find_bucket_collisions(nodes, config, tables)
        candidates = tables.write(nodes.join(members.select("node").distinct(), "node"))
        deduplicated = frames.deduplicate_by_key(
            frames.wrap_documents(rows, digest=col("digest")), "digest"
        )
        texts = deduplicated.join(candidates, "digest")
        texts = tables.write(texts.select("node", "signature", "cost", "document.text"))

        def verify_tiles(assignments: DataFrame) -> DataFrame:
            tiles = (
                tables.write(assignments)
                .join(texts.drop("cost"), "node")
                .groupBy("tile")
            )
            links = tiles.applyInArrow(
                lambda tile: _find_verified_links(tile, config), "a long, b long"
            )
            return tables.write(links)

        def split_into_chunks(hubs: DataFrame) -> DataFrame:
            return _assign_chunks(
                hubs.join(candidates.select("node", "cost"), "node"), tables
            )

        chunks = split_into_chunks(_assign_min_neighbour_hubs(members))
        hot_nodes = tables.write(
            _find_hot_bucket_nodes(members, chunks).join(
                texts.drop("signature"), "node"
            )
        )
        prefix_candidates = _find_prefix_candidates(hot_nodes, config, tables)
        first_pass_links = verify_tiles(
            _assign_hub_tiles(
                chunks.unionByName(_select_chunk_centres(prefix_candidates))
            )
        )

        members = _merge_bucket_members(members, hot_nodes, prefix_candidates)
        labelled = tables.write(frames.with_components(members, first_pass_links))
        mixed_buckets = tables.write(
            labelled.join(
                tables.write(_find_multi_component_buckets(labelled)), "bucket"
            )
        )
        members = tables.write(_find_unresolved_members(mixed_buckets))
        chunks = tables.write(
            split_into_chunks(_assign_component_hubs(members)).select("node", "chunk")
        )
        assignments = _assign_cross_component_tiles(
            members.join(chunks, "node"), tables
        )
        second_pass_links = verify_tiles(
            assignments.unionByName(_assign_rare_shingle_tiles(mixed_buckets))
        )

        links = second_pass_links.union(labelled.select("node", "component").distinct())
        node_keys = nodes.select("node", "digest", "first_id")
        clusters = frames.with_representatives(node_keys, links, tables).select(
            "digest",
            col("leader.first_id").alias("class_id"),
            (col("leader.digest") == col("digest")).alias("leads"),
        )
        return tables.keep(tables.write(clusters))


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a node ID, signature and ``cost`` (fraction of a chunk) for each distinct text."""

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch["text"])
        shingles = probminhash.shingle(texts, config.shingle_words)
        signatures = probminhash.compute_signatures(shingles, config.registers)
        chunk_fractions = np.array([len(text) for text in texts]) / config.chunk_bytes
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "signature": [signature.tobytes() for signature in signatures],
                "cost": np.maximum(chunk_fractions, 1 / _TEXTS_PER_CHUNK),
            }
        )

    schema = "doc_id long, digest binary, signature binary, cost double"
    return (
        frames.map_batches(rows, sketch_batch, schema)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            first("signature").alias("signature"),
            first("cost").alias("cost"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_bucket_collisions(
    nodes: DataFrame, config: SimilarityConfig, tables: IntermediateTables
) -> DataFrame:
    """Return the members of each LSH ``bucket`` of size ``n`` > 1, with its ``lowest`` node ID."""
    band_bytes = 2 * config.band_size
    band_hashes = (
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(config.bands)
    )
    members = nodes.select("node", explode(array(*band_hashes)).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    return tables.write(members.join(tables.write(buckets.filter("n > 1")), "bucket"))


def _assign_min_neighbour_hubs(members: DataFrame) -> DataFrame:
    """Assign each node a hub (``home``). A few get a second hub to bridge a large group's chunks."""
    is_bridge = pmod(F.hash("node"), _NODES_PER_BRIDGE) == 0
    bridge_hub = when(is_bridge, min_by("lowest", xxhash64("node", "bucket")))
    hubs = members.groupBy("node").agg(
        array(F.min("lowest"), bridge_hub).alias("homes")
    )
    return hubs.select(
        "node", posexplode(array_compact("homes")).alias("visit", "home")
    )


def _find_hot_bucket_nodes(members: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each hot-bucket node with one of its chunks and the size ``n`` of its largest bucket."""
    nodes = members.filter(col("n") > _CROWD).groupBy("node").agg(F.max("n").alias("n"))
    return nodes.join(chunks.groupBy("node").agg(F.min("chunk").alias("chunk")), "node")


def _find_prefix_candidates(
    crowd: DataFrame, config: SimilarityConfig, tables: IntermediateTables
) -> DataFrame:
    """Return each prefix bucket's members and ``centre``, the node with the least unique content.

    Buckets of rare shingles also get a ``tile``, shared by all such buckets with the same members.
    """
    members = prefix_buckets(crowd, config.shingle_words, config.threshold, tables)
    members = tables.write(members.join(crowd.drop("text"), "node"))
    is_rare = (F.sum("cost") <= 2) & (count("*") <= _RARE_FRACTION * F.max("n"))
    buckets = members.groupBy("bucket").agg(
        when(is_rare, bit_xor(xxhash64("node"))).alias("tile"),
        F.max(struct("share", "node")).alias("centre"),
    )
    return members.join(tables.write(buckets), "bucket")


def _select_chunk_centres(prefix_candidates: DataFrame) -> DataFrame:
    """Select the centre with the highest ``share`` in each chunk as an additional hub."""
    centres = prefix_candidates.groupBy("chunk").agg(
        F.max("centre")["node"].alias("home")
    )
    return centres.withColumn("node", col("home"))


def _merge_bucket_members(
    members: DataFrame, crowd: DataFrame, prefix_candidates: DataFrame
) -> DataFrame:
    """Union LSH and prefix bucket members; ``screened`` flags nodes the prefix filter processed."""
    screened = crowd.selectExpr("node", "true AS screened")
    by_band = members.selectExpr("node", "bucket", "false AS by_shingle")
    by_shingle = prefix_candidates.selectExpr(
        "node", "bucket", "true AS by_shingle", "tile"
    )
    all_members = by_band.unionByName(by_shingle, allowMissingColumns=True)
    return all_members.join(screened, "node", "left").fillna({"screened": False})


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple components, with the ``largest`` one and its ``size`` in each."""
    return (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("count"), bool_and("screened").alias("screened"))
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            F.max("count").alias("size"),
            max_by("component", struct("count", "component")).alias("largest"),
            bool_and("screened").alias("all_screened"),
        )
        .filter("components > 1")
    )


def _find_unresolved_members(mixed_buckets: DataFrame) -> DataFrame:
    """Return the LSH bucket members that may have matches outside the rare-shingle tiles.

    These are nodes that share a frequent prefix shingle with another component, and all members
    of any bucket that contains a node the prefix filter did not process.
    """
    unresolved = mixed_buckets.filter("by_shingle AND tile IS NULL").selectExpr(
        "node", "true AS unmet"
    )
    return (
        mixed_buckets.filter("NOT by_shingle")
        .join(unresolved.distinct(), "node", "left")
        .filter("unmet OR NOT all_screened")
        .select("bucket", "node", "component", "size", "largest")
    )


def _assign_component_hubs(members: DataFrame) -> DataFrame:
    """Assign one hub to a large component and another to the remaining nodes in its buckets.

    The component's chunks then contain only its own nodes and need not be compared with each other.
    """
    largest = max_by("largest", struct("size", "largest"))
    hub = xxhash64(largest, largest == first("component"))
    return members.groupBy("node").agg(hub.alias("home"))


def _assign_chunks(nodes: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Hash-partition the nodes of each hub (``home``) into chunks with a total cost of about 1."""
    nodes = tables.write(nodes)
    chunk_counts = tables.write(
        nodes.groupBy("home").agg(ceil(F.sum("cost")).alias("n_chunks"))
    )
    chunk = xxhash64("home", pmod(xxhash64(*nodes.columns), "n_chunks"))
    return nodes.join(chunk_counts, "home").select("node", "home", chunk.alias("chunk"))


def _assign_hub_tiles(chunks: DataFrame) -> DataFrame:
    """Build one tile per chunk, containing the chunk's nodes and their hubs."""
    assignments = chunks.select(
        col("chunk").alias("tile"), explode(array("node", "home"))
    )
    initial_columns = {"component": col("node"), "side": lit(0)}
    return assignments.toDF("tile", "node").distinct().withColumns(initial_columns)


def _assign_cross_component_tiles(
    members: DataFrame, tables: IntermediateTables
) -> DataFrame:
    """Build tiles pairing each node with the chunks that have another component in its buckets.

    A bucket's largest component is joined only to chunks with other components, never to its own.
    """
    members = tables.write(
        members.withColumn("outsider", col("component") != col("largest"))
    )
    bucket_chunks = members.groupBy("bucket", col("chunk").alias("other")).agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        array_distinct(array(lit(True), ~bool_or("outsider"))).alias("guests"),
    )
    target_chunks = tables.write(
        bucket_chunks.withColumn("outsider", explode("guests")).drop("guests")
    )
    return (
        members.join(target_chunks, ["bucket", "outsider"])
        .filter((col("component") != col("low")) | (col("component") != col("high")))
        .select(
            struct(least("chunk", "other"), greatest("chunk", "other")).alias("tile"),
            "node",
            "component",
            when(col("chunk") < col("other"), -1)
            .when(col("chunk") > col("other"), 1)
            .otherwise(0)
            .alias("side"),
        )
        .distinct()
    )


def _assign_rare_shingle_tiles(mixed_buckets: DataFrame) -> DataFrame:
    tile = struct(col("tile").alias("col1"), col("tile").alias("col2"))
    assignments = (
        mixed_buckets.filter(isnotnull("tile"))
        .select("tile", "node", "component")
        .distinct()
    )
    return assignments.withColumns({"tile": tile, "side": lit(0)})


def _find_verified_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify pairs on opposite sides of a tile and return the links needed to merge components.

    Side 0 is compared with itself. Pairs estimated to be far below the threshold are skipped.
    """
    threshold = config.threshold
    registers = config.registers
    stddev = math.sqrt(registers * threshold * (1 - threshold))
    min_matches = registers * threshold - _ESTIMATE_MARGIN_STDDEVS * stddev
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(-1, registers)
    shingles = probminhash.shingle(text_bytes(tile["text"]), config.shingle_words)
    components = tile["component"].to_numpy()
    sides = tile["side"].to_numpy()

    merged = components.copy()
    for i in range(1, len(merged)):
        candidates = np.flatnonzero(
            (merged[:i] != merged[i]) & (sides[:i] == -sides[i])
        )
        register_matches = signatures[candidates] == signatures[i]
        match_counts = register_matches.sum(axis=1)
        likely = np.flatnonzero(match_counts >= min_matches)
        bands = register_matches[likely].reshape(-1, config.bands, config.band_size)
        likely = likely[bands.all(axis=2).any(axis=1)]
        pending = candidates[likely[np.argsort(-match_counts[likely])]]
        while len(pending):
            j, pending = pending[0], pending[1:]
            if probminhash.similarity(shingles[i], shingles[j]) >= threshold - 1e-9:
                low, high = sorted((merged[i], merged[j]))
                merged[merged == high] = low
                pending = pending[merged[pending] != low]
    _, first_indices = np.unique(components, return_index=True)
    first_indices = first_indices[components[first_indices] != merged[first_indices]]
    return pa.table({"a": components[first_indices], "b": merged[first_indices]})
