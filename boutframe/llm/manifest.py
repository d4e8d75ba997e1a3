"""A Merkle manifest of a corpus, with inclusion proofs via Octopus multiproofs (Aumasson and Endignoux, CT-RSA 2018).

Each source has a tree whose leaves are its documents, and the roots of those trees are the leaves of a top tree.
A single root digest therefore commits to the corpus, and any document can be verified against it with a short proof.

Fetching proofs individually would join every document to dozens of nodes, with heavy skew on the nodes near the
root. Instead, the requested leaves are partitioned. Each partition determines which nodes it cannot compute from
its own leaves, fetches only those in one join, derives the nodes its proofs share, and expands the proofs locally.
Trees are also built in bounded chunks, so memory use grows with neither the size nor the number of sources.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, iter_rows
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    source_key,
    repartition_if_small,
    store,
)
from boutframe.llm.prefix_sums import with_prefix_sums
from boutframe.scratch import releases_steps
from boutframe.sources.files import literal_glob

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""The document columns included in a leaf digest."""
TOP_TREE_ID = -1
"""The id of the tree built over the source roots. Source trees are numbered from 0."""

_TABLES = ("sources", "leaves", "interiors")
_COORDINATE_FIELDS = {"tree": pa.int64(), "level": pa.int32(), "place": pa.int64()}
_NODE_SCHEMA = pa.schema(
    _COORDINATE_FIELDS | {"width": pa.int64(), "digest": pa.string()}
)
_REQUEST_SCHEMA = pa.schema(
    {"own_tree": pa.int64(), "partition": pa.int64()} | _COORDINATE_FIELDS
)
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_PROOF_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("leaf", "presented", "subroot", "root"), pa.string())
    | {"proof": pa.list_(_PROOF_STEP_TYPE)}
)


class Manifest(NamedTuple):
    """The stored Merkle trees. Nodes are keyed by ``(tree, level, place)``; ``width`` is their level's node count."""

    sources: DataFrame
    """``(source, tree, documents, subroot)``."""
    leaves: DataFrame
    """The level-0 nodes of the source trees, each with its ``doc_id``."""
    interiors: DataFrame
    """All other nodes."""
    root: str | None
    n_sources: int
    fanout: int

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The header is written last, so a partial write cannot be loaded."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = (
            F.lit(self.root).cast("string"),
            F.lit(self.n_sources),
            F.lit(self.fanout),
        )
        header = (
            self.leaves.sparkSession.range(1)
            .select(*metadata)
            .toDF("root", "n_sources", "fanout")
        )
        header.write.parquet(f"{path}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        header, *tables = (
            spark.read.parquet(literal_glob(f"{path}/{name}"))
            for name in ("header", *_TABLES)
        )
        return cls(*tables, *header.first())


def leaf_digest() -> Column:
    """Return the SHA-256 of a document's :data:`LEAF_FIELDS`, each encoded as ``<bytes>:<value>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in LEAF_FIELDS]
    encoded = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


@releases_steps
def build_manifest(
    docs: DataFrame, fanout: int = 3, levels_per_pass: int = 6
) -> Manifest:
    """Build a Merkle manifest over all documents, including their full texts. Digests are lower-case hex SHA-256.

    Leaves are sorted by id within each source, and sources are sorted in byte order, nulls first. Each group of
    ``fanout`` nodes, including a final partial group, is hashed into a parent until one node remains. Null and empty
    fields hash differently. The root of an empty table is None. Other columns are ignored; null and duplicate ids are
    handled by :func:`~boutframe.llm.corpus.deduplicate_by_id`. ``levels_per_pass`` affects only the execution plan.
    """
    if fanout < 2 or levels_per_pass < 1:
        raise ValueError(
            "A node needs room for at least two children, and a pass must build at least one level."
        )
    digests = store(
        _prepare_documents(docs).select(
            "doc_id", source_key(), leaf_digest().alias("digest")
        )
    )
    widths = store(digests.groupBy("origin").agg(F.count("*").alias("width")))
    trees = store(with_prefix_sums(widths, [], ["origin"], tree=F.lit(1)))
    indexed_digests = with_prefix_sums(
        digests, ["origin"], ["doc_id"], place=F.lit(1)
    ).withColumn("level", F.lit(0))
    with_tree_ids = join_with_auto_broadcast(indexed_digests, trees, "origin")
    leaves = store(with_tree_ids.select("doc_id", *_NODE_SCHEMA.names))

    source_interiors = _build_upper_levels(leaves, fanout, levels_per_pass)
    subroots = (
        leaves.select(_NODE_SCHEMA.names).union(source_interiors).where("width = 1")
    )
    n_sources = trees.count()
    top_leaves = store(
        subroots.selectExpr(
            f"{TOP_TREE_ID}L AS tree",
            "0 AS level",
            "tree AS place",
            f"{n_sources}L AS width",
            "digest",
        )
    )
    top_nodes = top_leaves.union(
        _build_upper_levels(top_leaves, fanout, levels_per_pass)
    )
    root = top_nodes.where("width = 1").first()
    sources = trees.join(
        top_leaves.selectExpr("place AS tree", "digest AS subroot"), "tree"
    )
    source_summary = sources.selectExpr(
        "origin.source", "tree", "width AS documents", "subroot"
    )
    return Manifest(
        source_summary,
        leaves,
        source_interiors.union(top_nodes),
        root and root.digest,
        n_sources,
        fanout,
    )


def build_proofs(
    manifest: Manifest, doc_ids: DataFrame | None = None, partition_leaves: int = 729
) -> DataFrame:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for the manifest's documents, optionally limited to ``doc_ids``.

    A proof has one step per level from the leaf up, holding the concatenated sibling digests ``left`` and ``right``
    of the path. A proof is about as large as a document, so avoid shuffling the result.
    """
    requested_leaves = (
        manifest.leaves
        if doc_ids is None
        else manifest.leaves.join(doc_ids.select("doc_id"), "doc_id", "semi")
    )
    multiproofs = build_multiproofs(
        manifest,
        requested_leaves.withColumn("presented", F.lit(None).cast("string")),
        partition_leaves,
    )
    return expand_multiproofs(multiproofs, manifest.n_sources, manifest.fanout).drop(
        "presented"
    )


def verify_documents(
    manifest: Manifest, docs: DataFrame, partition_leaves: int = 729
) -> DataFrame:
    """Verify documents against a manifest, adding ``folded_root`` and ``verified`` to the :func:`build_proofs` output.

    ``folded_root`` is recomputed from the document's current contents and its recorded proof. A document missing from
    the manifest gets nulls and fails verification. Edge cases are handled as in :func:`build_manifest`.
    """
    current_digests = _prepare_documents(docs).select(
        "doc_id", leaf_digest().alias("presented")
    )
    joined = store(current_digests.join(manifest.leaves, "doc_id", "left"))
    multiproofs = build_multiproofs(
        manifest, joined.where("tree IS NOT NULL"), partition_leaves
    )
    proofs = expand_multiproofs(multiproofs, manifest.n_sources, manifest.fanout)
    all_docs = proofs.unionByName(
        joined.where("tree IS NULL").select("doc_id"), allowMissingColumns=True
    )
    with_roots = all_docs.withColumn(
        "folded_root", compute_root_from_proof(F.col("presented"), F.col("proof"))
    ).drop("presented")
    return with_roots.withColumn(
        "verified", F.coalesce(F.col("folded_root") == manifest.root, F.lit(False))
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def build_multiproofs(
    manifest: Manifest, requested_leaves: DataFrame, partition_leaves: int
) -> DataFrame:
    """Return ``(tree, partition, width, leaves, helpers)``: the leaves and the minimal set of nodes to prove them.

    ``requested_leaves`` holds rows of the manifest's leaves, with the digest to verify, if any, in ``presented``.
    Each partition covers a range of ``partition_leaves`` consecutive leaves of one source.
    """
    n_sources = manifest.n_sources
    fanout = manifest.fanout
    sorted_leaves = F.sort_array(
        F.collect_list(F.struct("place", "doc_id", "digest", "presented"))
    ).alias("leaves")
    partition = F.expr(f"place div {partition_leaves}").alias("partition")
    partitions = store(
        requested_leaves.groupBy("tree", partition, "width").agg(sorted_leaves)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (tree, partition_id, *coordinates)
                for tree, partition_id, width, positions in iter_rows(
                    batch, *batch.column_names
                )
                for coordinates in find_helper_nodes(
                    tree, width, positions, n_sources, fanout
                )
            ]
            yield to_record_batch(rows, _REQUEST_SCHEMA)

    leaf_positions = partitions.select("tree", "partition", "width", "leaves.place")
    requests = store(
        leaf_positions.mapInArrow(build_requests, from_arrow_schema(_REQUEST_SCHEMA))
    )
    helper_nodes = join_with_auto_broadcast(
        manifest.leaves.select(_NODE_SCHEMA.names).union(manifest.interiors),
        requests,
        list(_COORDINATE_FIELDS),
    )
    helpers = helper_nodes.groupBy("own_tree", "partition").agg(
        F.collect_list(F.struct(*_COORDINATE_FIELDS, "digest"))
    )
    helpers_by_partition = store(helpers.toDF("tree", "partition", "helpers"))
    return join_with_auto_broadcast(
        partitions, helpers_by_partition, ["tree", "partition"], "left"
    )


def expand_multiproofs(
    multiproofs: DataFrame, n_sources: int, fanout: int
) -> DataFrame:
    """Expand the output of :func:`build_multiproofs` into one proof per document.

    The subroot and root are derived from each multiproof alone.
    """

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_rows(batch, "tree", "width", "helpers")
            for (tree, width, helpers), leaves in zip(
                rows, batch["leaves"], strict=True
            ):
                yield _build_partition_proofs(
                    tree, width, leaves.values, helpers or [], n_sources, fanout
                )

    return multiproofs.mapInArrow(expand_batches, from_arrow_schema(_PROOF_SCHEMA))


def find_helper_nodes(
    tree: int, width: int, positions: Iterable[int], n_sources: int, fanout: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the coordinates of the siblings along the leaf-to-root paths that are not themselves on any path."""
    for tree_id, n_leaves, path_positions in (
        (tree, width, set(positions)),
        (TOP_TREE_ID, n_sources, {tree}),
    ):
        for level, n_nodes in enumerate(_level_widths(n_leaves, fanout)):
            parents = {position // fanout for position in path_positions}
            children = (
                child
                for parent in parents
                for child in _child_range(parent, n_nodes, fanout)
            )
            yield from (
                (tree_id, level, child)
                for child in children
                if child not in path_positions
            )
            path_positions = parents


def _build_partition_proofs(
    tree: int,
    width: int,
    leaves: pa.StructArray,
    helpers: Sequence[dict],
    n_sources: int,
    fanout: int,
) -> pa.RecordBatch:
    """Build a partition's proofs bottom-up. Each node's step is computed once and shared by all proofs through it."""
    helper_digests = {
        (node["tree"], node["level"], node["place"]): node["digest"] for node in helpers
    }
    steps: list[tuple[str, str]] = []
    step_indices: list[np.ndarray] = []

    def traverse_to_root(
        tree_id: int, n_leaves: int, positions: np.ndarray, path_digests: dict[int, str]
    ) -> str:
        for level, n_nodes in enumerate(_level_widths(n_leaves, fanout)):
            step_indices.append(
                len(steps) + np.searchsorted(list(path_digests), positions)
            )
            parent_digests = {}
            for parent in dict.fromkeys(
                position // fanout for position in path_digests
            ):
                children = _child_range(parent, n_nodes, fanout)
                child_digests = [
                    path_digests.get(child) or helper_digests[tree_id, level, child]
                    for child in children
                ]
                path_offsets = (
                    i for i, child in enumerate(children) if child in path_digests
                )
                steps.extend(
                    ("".join(child_digests[:i]), "".join(child_digests[i + 1 :]))
                    for i in path_offsets
                )
                parent_digests[parent] = _digest(child_digests)
            path_digests, positions = parent_digests, positions // fanout
        return path_digests[0]

    positions, doc_ids, digests, presented = leaves.flatten()
    n_proofs = len(leaves)
    subroot = traverse_to_root(
        tree,
        width,
        positions.to_numpy(),
        dict(zip(positions.to_pylist(), digests.to_pylist(), strict=True)),
    )
    root = traverse_to_root(
        TOP_TREE_ID, n_sources, np.full(n_proofs, tree), {tree: subroot}
    )
    paths = pa.array(steps, _PROOF_STEP_TYPE).take(
        np.array(step_indices, np.int64).T.ravel()
    )
    proofs = pa.ListArray.from_arrays(
        np.arange(n_proofs + 1) * len(step_indices), paths
    )
    roots = (pa.repeat(digest, n_proofs) for digest in (subroot, root))
    return pa.record_batch([doc_ids, digests, presented, *roots, proofs], _PROOF_SCHEMA)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(
        deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), *LEAF_FIELDS[1:]))
    )


def _build_upper_levels(
    leaves: DataFrame, fanout: int, levels_per_pass: int
) -> DataFrame:
    """Build all nodes above the leaves. Each pass groups nodes by their ancestor ``levels_per_pass`` levels up."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, level, start, width, digests in iter_rows(
                batch, *batch.column_names, step=16
            ):
                for level_offset, n_nodes in zip(
                    range(1, levels_per_pass + 1),
                    _level_widths(width, fanout),
                    strict=False,
                ):
                    digests = [
                        _digest(digests[i : i + fanout])
                        for i in range(0, len(digests), fanout)
                    ]
                    start, width = start // fanout, -(-n_nodes // fanout)
                    rows += [
                        (tree, level + level_offset, position, width, digest)
                        for position, digest in enumerate(digests, start)
                    ]
            yield to_record_batch(rows, _NODE_SCHEMA)

    pass_results = []
    frontier = leaves
    ancestor = F.expr(f"place div {fanout**levels_per_pass}")
    for pass_number in count(1):
        grouped = frontier.where("width > 1").groupBy(
            "tree", "level", "width", ancestor
        )
        chunks = grouped.agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run")
        )
        chunk_digests = chunks.selectExpr(
            "tree", "level", "run[0].place AS first", "width", "run.digest"
        )
        pass_results.append(
            store(
                chunk_digests.mapInArrow(hash_chunks, from_arrow_schema(_NODE_SCHEMA))
            )
        )
        frontier = pass_results[-1].where(
            F.col("level") == pass_number * levels_per_pass
        )
        if frontier.where("width > 1").isEmpty():
            return reduce(DataFrame.union, pass_results)


def _level_widths(width: int, fanout: int) -> Iterator[int]:
    """Yield the node count of each level below the root, starting with ``width`` leaves."""
    while width > 1:
        yield width
        width = -(-width // fanout)


def _child_range(parent: int, width: int, fanout: int) -> range:
    return range(parent * fanout, min((parent + 1) * fanout, width))


def _digest(child_digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(child_digests).encode()).hexdigest()
