"""Near-duplicate clustering with MinHash LSH, two-stage verification and connected components.

Candidate pairs are never enumerated for a whole bucket. Documents are grouped into *tiles* of
bounded size, where a task compares their signatures, verifies their full shingle sets, and returns
only a spanning forest.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is assigned to one *block* of its largest bucket. A block's tile also includes that
   bucket's most central node and one representative of each other bucket its nodes belong to. This
   connects even a very large cluster of near duplicates at linear cost, whether they are similar
   to each other or only to their original.
3. Buckets that still span several components are compared exhaustively by signature, skipping pairs
   within the bucket's largest component. Candidates are verified in one tile per pair of blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    flatten,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from chainwright.llm.arrays import (
    apply_in_slices,
    to_binary_array,
    to_list_array,
    mix64,
    label_components,
)
from chainwright.llm.classes import (
    group_by_digest,
    with_node_id,
    with_component_id,
    with_root,
)
from chainwright.llm.documents import (
    DOC_KEY,
    left_join_lookup,
    document_key,
    select_keyed_texts,
    temp_column_name,
)
from chainwright.llm.minhash import MinHash, signatures_agree
from chainwright.llm.scratch import Materializer, prepare_for_skew_join, working_tables
from chainwright.operators.components import find_connected_components
from chainwright.operators.ranking import top_per_group
from chainwright.sources.workspace import materialize

DIGEST_COLUMNS = ["set_hash", "set_check"]
SKETCH_TYPE = "n_shingles long, set_hash long, set_check long, signature binary, buckets array<long>"

# Target block size. Documents with more than SHINGLES_PER_DOCUMENT shingles count as more than one.
DOCUMENTS_PER_BLOCK = 512
SHINGLES_PER_DOCUMENT = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept``.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a text
    that is null or has no words matches nothing. Rows with null ids can match, but ``component_id``
    is null only if the cluster has no other id. ``kept`` is true for every row whose id equals its
    ``component_id``. ``block_documents`` bounds task memory and does not affect the result.
    """
    clusters = _compute_clusters(docs, scheme, block_documents).select(
        *DOC_KEY, "n_shingles", "component_id"
    )
    return left_join_lookup(docs, clusters).withColumn(
        "kept", equal_null("doc_id", "component_id")
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per cluster, with the smallest id, even if the input has duplicate rows."""
    sort_key = struct(col("doc_id").isNull(), "doc_id", *DOC_KEY)
    clusters = _compute_clusters(docs, scheme, DOCUMENTS_PER_BLOCK)
    representatives = clusters.groupBy("root").agg(F.min(sort_key).alias("first"))

    key_cols = {temp_column_name(): value for value in document_key().values()}
    non_text_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    rank_col = temp_column_name()
    deduped = top_per_group(
        docs.withColumns(key_cols),
        key_cols,
        [struct(non_text_cols).cast("string")],
        1,
        rank_col,
    )
    keys_to_keep = representatives.select(*(f"first.{name}" for name in DOC_KEY)).toDF(
        *key_cols
    )
    return deduped.join(keys_to_keep, list(key_cols), "left_semi").drop(
        *key_cols, rank_col
    )


def _compute_clusters(
    docs: DataFrame, scheme: MinHash, block_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``root`` and ``component_id`` for each document key."""
    texts = select_keyed_texts(docs, "doc_id")
    with working_tables(docs.sparkSession) as store:
        sketches = store(with_node_id(_compute_sketches(texts, scheme)))
        digest_groups = store(group_by_digest(sketches, DIGEST_COLUMNS, "doc_id"))
        nodes = store(
            sketches.filter("n_shingles > 0").join(digest_groups, "node", "left_semi")
        )
        members = store(_find_shared_buckets(nodes))
        node_blocks = _assign_blocks(members, nodes, block_documents)
        candidates = store(
            node_blocks.join(texts.drop("doc_id").dropDuplicates(DOC_KEY), DOC_KEY)
        )
        members = store(members.join(candidates.select("node", "block", "hub"), "node"))

        tile_node = explode(array("node", "envoy", "hub")).alias("node")
        tiles = members.select(col("block").alias("tile"), tile_node)
        components = find_connected_components(
            store(_find_verified_links(tiles, candidates, scheme))
        )
        tiles = _build_remaining_tiles(
            members, candidates, components, scheme, block_documents, store
        )
        components = find_connected_components(
            store(components.union(_find_verified_links(tiles, candidates, scheme)))
        )

        clusters = sketches.drop("node").join(
            with_component_id(digest_groups, components), DIGEST_COLUMNS
        )
        result = clusters.select(
            *DOC_KEY, "doc_id", "n_shingles", "root", "component_id"
        )
        return materialize(result.distinct())


def _compute_sketches(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Compute MinHash sketches. Empty sets must not match, so their digest is the document key."""
    sketch = apply_in_slices(
        partial(_sketch_batch, scheme), SKETCH_TYPE, col("text"), size=2**19
    )
    df = texts.withColumn("sketch", sketch).select(*DOC_KEY, "doc_id", "sketch.*")
    is_empty = col("n_shingles") == 0
    return df.withColumns(
        {
            digest: when(is_empty, df[key]).otherwise(df[digest])
            for digest, key in zip(DIGEST_COLUMNS, DOC_KEY)
        }
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets, with bucket size and a random representative (``envoy``)."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("bucket_size"),
        min_by("node", F.hash("node", "bucket")).alias("envoy"),
    )
    return members.join(
        prepare_for_skew_join(buckets.filter("bucket_size > 1")), "bucket"
    )


def _assign_blocks(
    members: DataFrame, nodes: DataFrame, block_documents: int
) -> DataFrame:
    """Group nodes by their largest bucket and hash-partition each group into blocks of bounded load.

    A group's ``hub`` is the node with the highest total bucket size, typically the original document.
    """
    largest_bucket = max_by("bucket", struct("bucket_size", "bucket")).alias("home")
    total_bucket_size = F.sum("bucket_size").alias("company")
    assigned = (
        members.groupBy("node")
        .agg(largest_bucket, total_bucket_size)
        .join(nodes, "node")
    )
    bucket_stats = assigned.groupBy("home").agg(
        F.sum(greatest(col("n_shingles") / SHINGLES_PER_DOCUMENT, lit(1))).alias(
            "load"
        ),
        max_by("node", "company").alias("hub"),
    )
    block = xxhash64("home", _random_part_id(col("load"), block_documents)).alias(
        "block"
    )
    return assigned.join(prepare_for_skew_join(bucket_stats), "home").select(
        "node", block, "hub", "signature", *DOC_KEY
    )


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return a spanning forest of the verified links within each tile."""
    min_agreement = scheme.least_agreement()

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(scheme, min_agreement, tile)

    tile_docs = tiles.distinct().join(
        candidates.select("node", "signature", "text"), "node"
    )
    return tile_docs.groupBy("tile").applyInArrow(verify, "node long, parent long")


def _build_remaining_tiles(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    scheme: MinHash,
    part_size: int,
    store: Materializer,
) -> DataFrame:
    """Build tiles for nodes that share a bucket but not a component and pass the signature filter."""
    labeled_members = store(
        with_root(members.select("node", "bucket", "block"), components)
    )
    component_stats = labeled_members.groupBy("bucket", "root").agg(
        count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("n", "root")).alias("main"),
        F.sum("n").alias("total"),
        ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    in_main = col("root") == col("main.root")
    group_size = when(in_main, col("main.n")).otherwise(col("total") - col("main.n"))
    parts = store(
        labeled_members.join(
            prepare_for_skew_join(bucket_stats.filter("is_open")), "bucket"
        )
        .join(candidates.select("node", "signature"), "node")
        .groupBy(
            "bucket",
            in_main.alias("in_main"),
            _random_part_id(group_size, part_size).alias("part"),
        )
        .agg(collect_list(struct("node", "root", "block", "signature")).alias("nodes"))
    )
    part_pairs = (
        parts.filter("NOT in_main")
        .select(
            "bucket", col("part").alias("own_part"), col("nodes").alias("own_nodes")
        )
        .join(parts, "bucket")
        .filter("in_main OR own_part <= part")
    )
    signature_filter = partial(_screen_signatures, scheme.least_agreement())
    rebalanced = part_pairs.select("own_nodes", "nodes").hint("rebalance")
    matches = rebalanced.mapInArrow(signature_filter, "tile long, nodes array<long>")
    tiles = matches.groupBy("tile").agg(flatten(collect_list("nodes")).alias("nodes"))
    return tiles.select("tile", explode(array_distinct("nodes")).alias("node"))


def _random_part_id(total: Column, part_size: int) -> Column:
    """Hash the node to a partition id, splitting ``total`` into parts of about ``part_size``."""
    return pmod(xxhash64("node"), ceil(total / part_size))


def _sketch_batch(scheme: MinHash, texts: pa.Array) -> pa.Array:
    shingles, offsets = scheme.shingle_sets(texts)
    signatures = scheme.signatures(shingles, offsets)
    row_offsets = np.arange(len(offsets))
    columns = {"n_shingles": np.diff(offsets)}
    for name, values in zip(DIGEST_COLUMNS, (shingles, mix64(shingles))):
        columns[name] = np.diff(np.append(np.uint64(0), values).cumsum()[offsets]).view(
            np.int64
        )
    columns["signature"] = to_binary_array(
        signatures.astype(np.uint8).ravel(), row_offsets * signatures.shape[1]
    ).cast(pa.binary())
    columns["buckets"] = to_list_array(
        scheme.buckets(signatures).ravel(), row_offsets * scheme.bands
    )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _verify_tile(scheme: MinHash, min_agreement: int, tile: pa.Table) -> pa.Table:
    """Map each node in the tile to the smallest node reachable through verified links."""
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = tile["node"].to_numpy()
    is_candidate = signatures_agree(tile["signature"], tile["signature"], min_agreement)
    component_labels = label_components(
        len(nodes), *np.nonzero(np.triu(is_candidate, 1))
    )
    parents = nodes.copy()
    for label in np.flatnonzero(np.bincount(component_labels) > 1):
        rows = np.flatnonzero(component_labels == label)
        is_linked = scheme.are_linked(*scheme.shingle_sets(tile["text"].take(rows)))
        parents[rows] = nodes[
            rows[label_components(len(rows), *np.nonzero(np.triu(is_linked, 1)))]
        ]
    return pa.table({"node": nodes, "parent": parents}).filter(parents != nodes)


def _screen_signatures(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the tile id and candidate nodes for each pair of blocks with signature matches."""
    for batch in batches:
        matches = [
            _iter_candidate_matches(least, left.values, right.values)
            for left, right in zip(batch["own_nodes"], batch["nodes"])
        ]
        tiles, nodes = np.concatenate(
            [np.empty((2, 0), np.int64), *chain(*matches)], axis=1
        )
        tile_nodes = pa.table({"tile": tiles, "node": nodes}).group_by(
            "tile", use_threads=False
        )
        tile_nodes = tile_nodes.aggregate([("node", "distinct")]).rename_columns(
            ["tile", "nodes"]
        )
        yield from tile_nodes.to_batches()


def _iter_candidate_matches(
    least: int, left: pa.Array, right: pa.Array
) -> Iterator[list[np.ndarray]]:
    """Yield tile ids and nodes for each side, pairing a node with every block it has a candidate in."""
    is_candidate = signatures_agree(
        left.field("signature"), right.field("signature"), least
    )
    for name in ("root", "block"):
        is_candidate &= (
            left.field(name).to_numpy()[:, None] != right.field(name).to_numpy()
        )
    for source, target, pair_mask in (
        (left, right, is_candidate),
        (right, left, is_candidate.T),
    ):
        target_blocks, block_index = np.unique(
            target.field("block").to_numpy(), return_inverse=True
        )
        has_match, (rows, columns) = np.zeros(
            (len(source), len(target_blocks)), bool
        ), np.nonzero(pair_mask)
        has_match[rows, block_index[columns]] = True
        rows, columns = np.nonzero(has_match)
        block, node = (
            source.field(name).to_numpy()[rows] for name in ("block", "node")
        )
        yield [block ^ target_blocks[columns], node]
