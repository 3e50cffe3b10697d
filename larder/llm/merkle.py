"""Merkle manifests: a root digest for a dataset and a compact inclusion proof for each row.

Each row is a leaf. Each source's leaves are sorted by id and hashed in sibling groups, level by
level, up to the source's subroot. The subroots are sorted by source and hashed the same way to give
the root. Digests are lowercase hex SHA-256, and a parent hashes its children's concatenated digests.

The trees are content-addressed: each record maps a digest to its children. Proofs are generated
top-down. The base-``fan_out`` digits of a leaf's rank select a child at each level, its siblings
are collected, and the path is reversed at the end. Requests with a common rank prefix share their
traversal, so each node is visited once regardless of its leaf count, which avoids hot join keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common.frames import checkpoint, prepare, unwrap_rows
from larder.toolkit.relational import first_per_key, skew_join, add_row_numbers

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Maximum number of adjacent nodes that a task hashes through several levels without a shuffle.
_BLOCK_NODES = 1024
_LEVELS_PER_PLAN = 4
_PATH_TYPE = "array<struct<place: int, siblings: array<string>>>"
_TABLES = ("leaves", "sources", "nodes")


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``root`` digest (None if empty) and the tables used to generate proofs.

    - ``sources``: each source's rank (``tree``), ``n_leaves``, ``height`` and ``subroot``.
    - ``leaves``: each row's ``doc_id``, ``leaf`` digest, ``tree`` and ``rank`` within that tree.
    - ``nodes``: the ``children`` of each ``digest``, and its ``level`` above the leaves or, if
      ``is_top``, above the subroots.
    """

    root: str | None
    fan_out: int
    columns: list[str]
    leaves: DataFrame
    sources: DataFrame
    nodes: DataFrame

    def write(self, location: str) -> None:
        """Write the manifest to a new directory. The root is written last as a commit marker."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{location}/{name}", compression="zstd")
        self.leaves.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.root).cast("string").alias("root"),
            F.lit(self.fan_out).alias("fan_out"),
            F.lit(self.columns).alias("columns"),
        ).write.parquet(f"{location}/root")


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Read a manifest written by ``Manifest.write``."""
    root_df, *tables = (
        prepare(spark).read.parquet(f"{location}/{n}") for n in ("root", *_TABLES)
    )
    return Manifest(*root_df.first(), *tables)


def compute_leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row's values, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in columns)
    encoded = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in encoded)), 256)


def build_manifest(
    documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS, fan_out: int = 3
) -> Manifest:
    """Build a Merkle tree over ``columns`` for each ``source`` and combine them under one root.

    Nodes are hashed in groups of ``fan_out``. The last group of a level may be smaller, and is
    hashed even if it has only one node. A source with a single leaf uses it as the subroot, and a
    dataset with a single subroot uses it as the root.

    Sources are sorted in byte order, nulls first. Within a source, rows are sorted by id, nulls
    first, with ties broken by digest. Each duplicate row gets its own leaf. Null and empty values
    hash differently, texts are hashed in full, and other columns are not read. The tables are
    checkpointed in temporary storage until the manifest is written.
    """
    if not 2 <= fan_out <= _BLOCK_NODES:
        raise ValueError(f"fan_out must be from 2 to {_BLOCK_NODES}")
    prepare(documents.sparkSession)
    # Wrap the source in a struct, which is never null, to make the join null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("key")
    hashed = checkpoint(
        documents.select(
            source_key, "doc_id", compute_leaf_digest(columns).alias("leaf")
        )
    )
    numbered = add_row_numbers(hashed, ["key", "doc_id", "leaf"], "number")
    row_ranges = numbered.groupBy("key").agg(
        F.min("number").alias("first"), F.count("*").alias("size")
    )
    trees = add_row_numbers(checkpoint(row_ranges), ["first"], "tree", after=-1)
    trees = trees.withColumn("height", _tree_height(F.col("size"), fan_out))
    ranked = numbered.join(trees, "key").withColumn("rank", F.expr("number - first"))
    leaves = checkpoint(ranked.select("doc_id", "leaf", "tree", "rank", "height"))

    max_height, top_height = _get_tree_heights(trees, fan_out)
    source_nodes, subroots = _build_tree_levels(
        leaves.withColumnRenamed("leaf", "digest"), max_height, fan_out
    )
    sources = checkpoint(
        trees.join(subroots, "tree").selectExpr(
            "key.source", "tree", "size AS n_leaves", "height", "digest AS subroot"
        )
    )
    top_leaves = sources.selectExpr(
        "0L tree", "tree rank", f"{top_height} height", "subroot digest"
    )
    top_nodes, roots = _build_tree_levels(top_leaves, top_height, fan_out)
    nodes = source_nodes.withColumn("is_top", F.lit(False)).union(
        top_nodes.withColumn("is_top", F.lit(True))
    )
    nodes = checkpoint(nodes.distinct().sortWithinPartitions("is_top", "level"))
    (root,) = roots.agg(F.max("digest")).first()
    return Manifest(root, fan_out, list(columns), leaves.drop("height"), sources, nodes)


def generate_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns for each row's ``leaf`` digest.

    A proof has one step per level, from the leaf to the root: the node's zero-based index in its
    sibling group (``place``) and its ``siblings`` from left to right. Duplicate rows get the proof
    of the first occurrence. A null or unknown leaf gets a null subroot and proof. Existing columns
    with these three names are overwritten; other columns pass through.
    """
    positions = first_per_key(
        manifest.leaves.drop("doc_id"), ["leaf"], ["tree", "rank"]
    )
    wrapped = requests.select("leaf", F.struct("*").alias("row"))
    joined = checkpoint(
        skew_join(wrapped, positions, ["leaf"], "left").select("tree", "rank", "row")
    )
    matched = joined.filter("tree IS NOT NULL")
    max_height, top_height = _get_tree_heights(manifest.sources, manifest.fan_out)
    root = F.lit(manifest.root).cast("string")

    root_node = requests.sparkSession.range(1, numPartitions=1).select(
        F.col("id").alias("tree"),
        F.lit(top_height).alias("height"),
        root.alias("digest"),
        F.array().cast(_PATH_TYPE).alias("path"),
    )
    root_node = checkpoint(root_node)
    sources = manifest.sources.join(
        matched.select("tree").distinct(), "tree", "left_semi"
    )
    sources = sources.selectExpr("0L AS tree", "tree AS rank", "height AS row")
    subroots = _trace_proof_paths(
        manifest, True, root_node, top_height, checkpoint(sources)
    )
    subroots = checkpoint(
        subroots.selectExpr("rank AS tree", "row AS height", "digest", "path")
    )
    leaf_paths = _trace_proof_paths(manifest, False, subroots, max_height, matched)
    rows = leaf_paths.unionByName(
        joined.filter("tree IS NULL"), allowMissingColumns=True
    )
    return unwrap_rows(
        rows, {"subroot": F.col("start"), "root": root, "proof": F.reverse("path")}
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from a leaf digest and its proof."""

    def hash_with_siblings(digest: Column, step: Column) -> Column:
        return _hash_children(
            F.array_insert(step["siblings"], step["place"] + 1, digest)
        )

    return F.aggregate(proof, leaf, hash_with_siblings)


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Verify rows, such as a later copy or a subset of the dataset, against the manifest.

    ``leaf`` is the row's digest if the manifest contains it, otherwise the first digest recorded
    for its ``doc_id``. In addition to the columns from ``generate_proofs``, ``folded_root`` is the
    root recomputed from the row's current values and that proof, and ``verified`` is whether it
    matches the manifest's root.

    A modified row with a null or unknown id gets nulls and fails verification. Duplicate rows are
    preserved. Other columns pass through and are included in the shuffle; any that share a name
    with an output column are overwritten.
    """
    rows = documents.select(
        "doc_id", compute_leaf_digest(manifest.columns).alias("digest"), F.struct("*")
    )
    results = verify_digests(manifest, rows.toDF("doc_id", "digest", "row"))
    return unwrap_rows(results, {name: F.col(name) for name in results.columns[3:]})


def verify_digests(manifest: Manifest, digests: DataFrame) -> DataFrame:
    """Like ``verify_documents``, but for rows with a ``doc_id`` and a precomputed ``digest``.

    The digest must come from ``compute_leaf_digest``. This avoids shuffling a large dataset's text.
    """
    known_digests = manifest.leaves.selectExpr(
        "leaf AS digest", "leaf AS own"
    ).distinct()
    first_leaves = first_per_key(manifest.leaves, ["doc_id"], ["tree", "rank"]).select(
        "doc_id", "leaf"
    )
    wrapped = digests.select("doc_id", "digest", F.struct("*").alias("row"))
    matched = skew_join(
        skew_join(wrapped, known_digests, ["digest"], "left"),
        first_leaves,
        ["doc_id"],
        "left",
    )
    proofs = generate_proofs(
        manifest, unwrap_rows(matched, {"leaf": F.coalesce("own", "leaf")})
    )
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof("digest", "proof")
    )
    return recomputed.withColumn(
        "verified", F.expr("coalesce(folded_root = root, false)")
    )


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _tree_height(n_leaves: Column, fan_out: int) -> Column:
    """Return the number of levels above the leaves in a tree with ``n_leaves`` leaves."""
    capacities = [fan_out**levels for levels in range(63) if fan_out**levels < 2**63]
    return F.size(F.filter(F.lit(capacities), lambda capacity: capacity < n_leaves))


def _get_tree_heights(trees: DataFrame, fan_out: int) -> tuple[int, int]:
    """Return the maximum source tree height and the height of the tree above the subroots."""
    stats = trees.agg(
        F.max("height").alias("tallest"), F.count("*").alias("count")
    ).fillna(0)
    return tuple(stats.select("tallest", _tree_height(F.col("count"), fan_out)).first())


def _build_tree_levels(
    leaves: DataFrame, max_height: int, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Build the trees bottom-up and return their internal nodes and their roots.

    ``leaves`` must have ``tree``, ``height``, ``rank`` and ``digest`` columns.
    """
    levels_per_pass = max(
        levels for levels in range(1, 11) if fan_out**levels <= _BLOCK_NODES
    )
    layers = [
        leaves.selectExpr(
            "tree",
            "height",
            "0 level",
            "rank",
            "digest",
            "CAST(NULL AS array<string>) children",
        )
    ]
    for level in range(0, max_height, levels_per_pass):
        pending = layers[-1].filter(f"level = {level} AND height > {level}")
        levels = range(level + 1, min(level + levels_per_pass, max_height) + 1)
        layers.append(checkpoint(_hash_blocks(pending, levels, fan_out)))
    nodes = reduce(DataFrame.union, layers)
    roots = nodes.filter("level = height").select("tree", "digest")
    return nodes.filter("level > 0").select("digest", "children", "level"), roots


def _hash_blocks(nodes: DataFrame, levels: range, fan_out: int) -> DataFrame:
    """Compute the nodes at ``levels``, reducing each block to a single node at the last level."""
    block = F.expr(f"rank DIV {fan_out ** len(levels)} AS block")
    members = F.sort_array(F.collect_list(F.struct("rank", "digest")))
    blocks = nodes.groupBy("tree", "height", block).agg(
        members.alias(f"level{levels[0] - 1}")
    )
    for level in levels:
        child_col = f"level{level - 1}"
        first_rank = f"block * {fan_out ** (levels[-1] - level)}"
        sibling_groups = f"""transform(
            sequence(1, size({child_col}), {fan_out}), at -> slice({child_col}, at, {fan_out}).digest)"""
        parents = f"""transform({sibling_groups}, (children, at) -> struct({level} AS level,
            {first_rank} + at AS rank, sha2(array_join(children, ''), 256) AS digest, children))"""
        blocks = blocks.withColumn(f"level{level}", F.expr(parents))
    new_nodes = F.inline(F.concat(*(f"level{level}" for level in levels)))
    return blocks.select("tree", "height", new_nodes).filter("level <= height")


def _trace_proof_paths(
    manifest: Manifest,
    is_top: bool,
    roots: DataFrame,
    max_height: int,
    requests: DataFrame,
) -> DataFrame:
    """Return each request's ``digest``, the ``path`` to it, and its tree's root as ``start``.

    A request has a ``tree``, a leaf ``rank`` and an arbitrary ``row`` payload. ``roots`` has each
    tree's ``height``, its root ``digest``, and the ``path`` to that root.
    """
    fan_out = manifest.fan_out
    roots = roots.selectExpr(
        "height", "tree", "0L rank", "digest", "path", "digest start"
    )

    def get_roots_at(level: int) -> DataFrame:
        return roots.filter(F.col("height") == level).drop("height")

    def descend(frontier: DataFrame, level: int, targets: DataFrame) -> DataFrame:
        level_nodes = manifest.nodes.filter(
            (F.col("is_top") == is_top) & (F.col("level") == level)
        )
        parents = frontier.join(
            level_nodes.select("digest", "children").hint("shuffle_merge"), "digest"
        )
        children = targets.withColumn("parent", F.expr(f"rank DIV {fan_out}")).hint(
            "shuffle_merge"
        )
        index = f"int(rank % {fan_out})"
        siblings = (
            f"slice(children, 1, {index}) || slice(children, {index} + 2, {fan_out})"
        )
        joined = children.join(
            parents.withColumnRenamed("rank", "parent"), ["tree", "parent"]
        )
        return joined.selectExpr(
            *targets.columns,
            f"get(children, {index}) AS digest",
            f"path || array(struct({index} AS place, {siblings} AS siblings)) AS path",
            "start",
        )

    frontier = get_roots_at(max_height)
    for level in range(max_height, 1, -1):
        prefixes = requests.selectExpr(
            "tree", f"rank DIV {fan_out ** (level - 1)} AS rank"
        )
        frontier = descend(frontier, level, prefixes.distinct()).union(
            get_roots_at(level - 1)
        )
        if level % _LEVELS_PER_PLAN == 0:
            frontier = checkpoint(frontier)
    single_leaf_paths = requests.join(get_roots_at(0), ["tree", "rank"])
    return (
        descend(frontier, 1, requests).unionByName(single_leaf_paths)
        if max_height
        else single_leaf_paths
    )
