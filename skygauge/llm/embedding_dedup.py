"""Near-duplicate detection for embeddings, using a product-quantised inverted index (IVF-PQ).

Identical vectors are collapsed into one weighted node. Each node is a member of one inverted list
and probes nearby lists; members are shuffled as PQ codes and queries in half precision. Distance
table lookups prune most pairs, with no false negatives because each member's quantisation error is
accounted for. Only the remaining nodes are joined to their vectors for exact cosine reranking.

Long lists are split into tiles of bounded size. Each tile returns link counts and a spanning forest
instead of pairs, so the output stays linear in the input. A large group of near duplicates gets its
own list, a *dense cluster* (``crowd`` in column and attribute names). Its members are provably
linked, so their mutual links are simply counted and they are compared only with non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from skygauge.llm import frames
from skygauge.llm.arrays import sizes_to_offsets
from skygauge.llm.frames import Batches
from skygauge.llm.quantisation import Index
from skygauge.session import IntermediateTables

_ENCODED_SCHEMA = (
    "node long, space binary, copies long, query binary, home long, codes binary, error float, "
    "probes array<long>"
)
_CELL_KEYS = ["space", "list"]
_TILE_KEYS = [*_CELL_KEYS, "member_part", "query_part"]
_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 3e-3
_MIN_DENSE_CLUSTER_SAMPLES = 16


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index parameters for the near-duplicate search.

    ``recall`` is the target recall for pairs exactly at the threshold, used to size the probes;
    closer pairs have higher recall. The index is fitted on about ``sample_size`` distinct vectors.
    Its list count is the square root of the largest label's size, capped at ``max_lists``.
    Every vector is indexed. A tile has about ``tile_side`` members and as many queries; near
    duplicates form a dense cluster if there are enough of them to fill a tile.
    """

    threshold: float = 0.93
    recall: float = 0.999
    sample_size: int = 20_000
    max_lists: int = 4096
    subspaces: int = 16
    tile_side: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label by cosine similarity.

    Returns one row per input row with ``vec_id``, ``n_links`` to other rows, ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is the row's own id). A row
    has no links if its label or vector is null, or the vector is zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows are linked to each
    other, and null ids sort last.
    """
    if not -1 <= config.threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    df = _with_space_and_digest(embeddings)
    with IntermediateTables() as tables:
        nodes = tables.write(_distinct_vectors(df))
        links = tables.write(_find_links(nodes, config, tables))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("found"))
        edges = links.select(col("node").alias("a"), col("root").alias("b"))
        node_stats = nodes.select("node", "digest", "first_id", "copies").join(
            degrees, "node", "left"
        )
        assignments = frames.with_representatives(node_stats, edges, tables).select(
            "digest",
            (coalesce("found", lit(0)) + col("copies") - 1).alias("n_links"),
            col("leader.first_id").alias("first_id"),
        )
        assignments = tables.keep(tables.write(assignments))
    component_id = coalesce("first_id", "vec_id")
    return df.join(assignments, "digest", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_space_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add a ``space`` blocking key (label and dimension) and a ``digest`` of label and vector."""

    def hash_with_label(value: Column) -> Column:
        return frames.fingerprint(to_json(struct("label", value.alias("value"))))

    return embeddings.select(
        col("vec_id").cast("long"),
        "label",
        col("embedding").cast("array<double>"),
        hash_with_label(array_size("embedding")).alias("space"),
        hash_with_label(col("embedding")).alias("digest"),
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
        )
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("space").alias("space"),
            first("embedding").alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_links(
    nodes: DataFrame, config: SearchConfig, tables: IntermediateTables
) -> DataFrame:
    """Return ``n_links`` and the component ``root`` for each ``node`` per tile or dense cluster."""
    index = nodes.sparkSession.sparkContext.broadcast(_fit_index(nodes, config))
    in_dense_cluster = col("home") >= index.value.first_crowd
    encoded = tables.write(_encode_nodes(nodes, index)).withColumn(
        "in_crowd", in_dense_cluster
    )
    candidates = tables.write(_probe(encoded, index, config, tables))
    tiles = candidates.join(
        nodes.select("node", "copies", "embedding"), "node"
    ).groupBy(*_TILE_KEYS)
    schema = "node long, n_links long, root long"
    reranked = tiles.applyInArrow(lambda tile: _rerank(tile, config.threshold), schema)
    return reranked.unionByName(
        _link_dense_clusters(encoded.filter("in_crowd"), tables)
    )


def _link_dense_clusters(members: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Link each node to all other nodes in the same dense cluster and space."""
    keys = ["space", "home"]
    clusters = members.groupBy(*keys).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return members.join(tables.write(clusters), keys).select("node", n_links, "root")


def _probe(
    encoded: DataFrame,
    index: Broadcast[Index],
    config: SearchConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Find the tiles in which each node is a link candidate, as a member or as a query."""
    probes = encoded.withColumn("list", explode("probes")).drop("probes", "copies")
    is_member = col("home") == col("list")
    is_query = ~(is_member & col("in_crowd"))
    cells = probes.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(is_member) / config.tile_side).alias("member_parts"),
        ceil(count_if(is_query) / config.tile_side).alias("query_parts"),
    )
    probes = probes.join(
        tables.write(cells.filter("member_parts > 0 AND query_parts > 0")), _CELL_KEYS
    )

    def assign_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        """Hash-partition rows within their role and replicate to all partitions of the other."""
        other_partitions = sequence(lit(0), col(f"{other_role}_parts") - 1)
        return df.select(
            "*",
            lit(role == "member").alias("is_member"),
            pmod(xxhash64("node"), f"{role}_parts").alias(f"{role}_part"),
            explode(other_partitions).alias(f"{other_role}_part"),
        )

    def filter_tile(tile: pa.Table) -> pa.Table:
        return _filter_candidates(tile, index.value, config.threshold).select(
            schema.names
        )

    members = assign_tiles(probes.filter(is_member).drop("query"), "member", "query")
    queries = assign_tiles(
        probes.filter(is_query).drop("codes", "error"), "query", "member"
    )
    tile_rows = members.unionByName(queries, allowMissingColumns=True).drop("in_crowd")
    schema = tile_rows.select(
        *_TILE_KEYS, "node", "home", "is_member"
    ).schema.toNullable()
    return tile_rows.groupBy(*_TILE_KEYS).applyInArrow(filter_tile, schema)


def _fit_index(nodes: DataFrame, config: SearchConfig) -> Index:
    sizes = nodes.groupBy("space").count().agg(F.max("count"), F.sum("count")).first()
    max_space_size, n_nodes = (size or 1 for size in sizes)
    sample = frames.bounded_sample(nodes, "digest", config.sample_size)
    vectors = (
        sample.select("digest", "embedding").toArrow().sort_by("digest")["embedding"]
    )
    by_dimension = (
        unit_vectors for _, unit_vectors in _normalize_by_dimension(vectors)
    )
    training_vectors = max(by_dimension, key=len, default=np.ones((1, 1)))
    n_lists = min(math.isqrt(max_space_size), config.max_lists)
    min_cluster_size = max(
        config.tile_side * min(config.sample_size / n_nodes, 1),
        _MIN_DENSE_CLUSTER_SAMPLES,
    )
    return Index.fit(
        training_vectors,
        n_lists,
        config.subspaces,
        config.threshold,
        config.recall,
        min_cluster_size,
    )


def _encode_nodes(nodes: DataFrame, index: Broadcast[Index]) -> DataFrame:
    """Compute each node's PQ codes and probes. Nodes probe only their own list and later ones."""

    def encode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BATCH_SIZE):
                chunk = batch.slice(offset, _BATCH_SIZE)
                for mask, unit_vectors in _normalize_by_dimension(chunk["embedding"]):
                    yield encode_batch(chunk.filter(mask), unit_vectors)

    def encode_batch(rows: pa.RecordBatch, unit_vectors: np.ndarray) -> pa.RecordBatch:
        list_ids, codes, errors = index.value.encode(unit_vectors)
        probe_mask = index.value.probes(unit_vectors)
        probe_mask &= np.arange(probe_mask.shape[1]) >= list_ids[:, None]
        offsets = sizes_to_offsets(probe_mask.sum(axis=1))
        return pa.record_batch(
            {
                "node": rows["node"],
                "space": rows["space"],
                "copies": rows["copies"],
                "query": [
                    vector.tobytes() for vector in unit_vectors.astype(np.float16)
                ],
                "home": list_ids,
                "codes": [code.tobytes() for code in codes],
                "error": errors,
                "probes": pa.ListArray.from_arrays(offsets, probe_mask.nonzero()[1]),
            }
        )

    vectors = nodes.select("node", "space", "copies", "embedding")
    return frames.map_partitions(vectors, encode_partition, _ENCODED_SCHEMA)


def _normalize_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching L2-normalized vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        matrix = (
            pc.list_flatten(vectors.filter(dims == dim)).to_numpy().reshape(-1, dim)
        )
        # Scale by the largest component first so that the squares do not overflow.
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield dims == dim, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _filter_candidates(tile: pa.Table, index: Index, threshold: float) -> pa.Table:
    """Keep the members and queries of a tile that may have a match, based on PQ distances."""

    def to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(
            len(column), -1
        )

    members, queries, mask = _pairs(tile)
    if mask.any():
        vectors = to_matrix(queries["query"], np.float16)
        codes = to_matrix(members["codes"], np.uint8)
        max_distance = (
            math.sqrt(2 - 2 * threshold)
            + _ROUNDING_TOLERANCE
            + members["error"].to_numpy()
        )
        mask &= (
            index.distances(vectors, tile["list"][0].as_py(), codes)
            <= max_distance[:, None]
        )
    return pa.concat_tables(
        [members.filter(mask.any(axis=1)), queries.filter(mask.any(axis=0))]
    )


def _rerank(tile: pa.Table, threshold: float) -> pa.Table:
    *sides, adjacency = _pairs(tile)
    [(_, members)], [(_, queries)] = (
        _normalize_by_dimension(side["embedding"]) for side in sides
    )
    adjacency &= members @ queries.T >= threshold
    nodes, copies = (
        [side[name].to_numpy() for side in sides] for name in ("node", "copies")
    )
    n_links = np.concatenate([adjacency @ copies[1], copies[0] @ adjacency])
    columns = [np.concatenate(nodes), n_links, _find_component_roots(adjacency, *nodes)]
    return pa.table(columns, ["node", "n_links", "root"]).filter(n_links > 0)


def _pairs(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's members, its queries, and a mask of the pairs to compare in this tile.

    Two members of the same list both probe it, so only the query with the lower node id counts.
    """
    members = tile.filter(tile["is_member"])
    queries = tile.filter(pc.invert(tile["is_member"]))
    from_other_list = queries["home"].to_numpy() != queries["list"].to_numpy()
    has_lower_id = queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    return members, queries, from_other_list | has_lower_id


def _find_component_roots(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Return the smallest connected node id for each row, then each column, of ``adjacency``."""
    sentinel = np.iinfo(np.int64).max
    while True:
        row_ids = np.minimum(
            row_ids,
            np.where(adjacency, col_ids, sentinel).min(axis=1, initial=sentinel),
        )
        new_col_ids = np.minimum(
            col_ids,
            np.where(adjacency.T, row_ids, sentinel).min(axis=1, initial=sentinel),
        )
        if np.array_equal(new_col_ids, col_ids):
            return np.append(row_ids, col_ids)
        col_ids = new_col_ids
