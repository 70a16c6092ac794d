"""Merkle tree manifest of a dataset, with an inclusion proof for any document.

Each row is a leaf. The leaves of a group are sorted by id and hashed in chunks of ``fanout`` until
one node remains, the group's *subroot*. The subroots are hashed the same way up to the *root*.
Inner nodes are content-addressed records that map a digest to its children, so identical subtrees
are deduplicated.

A leaf's rank, written in base ``fanout``, encodes its path. Proof requests start at the root, look
up each digest, descend to the child indexed by their next digit and collect its siblings. The
collected siblings, reversed, are the proof. Requests share one row until their paths diverge, so a
node is looked up once however many pass through it, and the root does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sha2,
    size,
    spark_partition_id,
    struct,
    transform,
)

from shelfroute.functions.choices import first_matching_label
from shelfroute.operators.joins import lookup, union_all
from shelfroute.sources.database import Database, DataDir
from shelfroute.sources.publishing import (
    Version,
    get_latest_version,
    publishing,
    table_path,
)
from shelfroute.sources.scratch import materialize

# Approximate number of nodes to hash, or proof requests to batch, in a single row.
BUNDLE_SIZE = 128

_NODES = "digest string, children array<string>, level int"
_NO_STEPS = "CAST(array() AS array<struct<before binary, after binary>>)"


@dataclass(frozen=True)
class MerkleScheme:
    """Tree configuration: the hashed columns, the grouping column and the children per node."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a node needs room for two children at least")

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<bytes>:<value>`` (``-`` if null)."""
        values = [col(name).cast("string") for name in self.fields]
        encoded = [concat(octet_length(v).cast("string"), lit(":"), v) for v in values]
        return sha2(concat(*[coalesce(value, lit("-")) for value in encoded]), 256)

    def height(self, n_leaves: int) -> int:
        return next(height for height in count() if self.fanout**height >= n_leaves)


@dataclass(frozen=True)
class Manifest:
    """A published manifest. ``root`` is ``None`` if it has no leaves.

    ``leaves`` holds each document's ``tree`` (its group) and its ``rank`` in that tree. ``trees``
    holds each group's ``subroot`` and ``rank``. ``nodes`` is partitioned by ``level``, starting at
    1. The levels above the subroots are numbered after those of the tallest group.
    """

    scheme: MerkleScheme
    root: str | None
    group_levels: range
    top_levels: range
    leaves: DataFrame
    trees: DataFrame
    nodes: DataFrame


def build_manifest(
    docs: DataFrame,
    output_dir: str | None = None,
    scheme: MerkleScheme = MerkleScheme(),
) -> Manifest:
    """Hash every row of ``docs`` and publish the manifest. Texts are read once and not shuffled.

    Values are hashed as stored, so a null differs from an empty string and invalid UTF-8 bytes are
    hashed unchanged. A null id or group sorts first. Rows with the same id are ordered by leaf
    hash, and each duplicate row gets its own leaf. Columns outside the scheme are ignored.
    """
    with publishing(docs.sparkSession, output_dir) as version:
        tree = struct(col(scheme.group).alias("group")).alias("tree")
        hashed = materialize(docs.select("doc_id", tree, scheme.leaf().alias("leaf")))
        leaves, tree_sizes = _rank_within_trees(hashed, ["doc_id", "leaf"])
        leaves = version.write("leaves", leaves)
        n_trees, max_size = tree_sizes.agg(F.count("*"), F.max("size")).first()
        group_levels, top_levels = _get_level_ranges(scheme, n_trees, max_size)

        members = leaves.withColumnRenamed("leaf", "digest")
        subroots, group_nodes = _build_tree_levels(members, scheme, group_levels)
        subroots = subroots.selectExpr(
            "0 AS tree", "tree AS member", "size AS n_leaves", "digest"
        )
        members, _ = _rank_within_trees(subroots, ["member"])
        roots, top_nodes = _build_tree_levels(members, scheme, top_levels)

        empty_nodes = docs.sparkSession.createDataFrame([], _NODES).limit(0)
        nodes = union_all([empty_nodes, *group_nodes, *top_nodes]).distinct()
        nodes.write.partitionBy("level").parquet(table_path(version.folder, "nodes"))
        summary = roots.select(
            F.max("digest").alias("root"),
            lit(list(scheme.fields)).alias("fields"),
            lit(scheme.group).alias("group"),
            lit(scheme.fanout).alias("fanout"),
            lit(n_trees).cast("long").alias("n_trees"),
            lit(max_size).cast("long").alias("largest_tree"),
        )
        trees = members.selectExpr(
            "member AS tree", "rank", "n_leaves", "digest AS subroot"
        )
        version.write_all({"summary": summary, "trees": trees})
    return _load_manifest_version(version)


def read_manifest(spark: SparkSession, output_dir: str) -> Manifest:
    """Read the latest manifest published in ``output_dir``."""
    return _load_manifest_version(get_latest_version(spark, output_dir))


def add_inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to rows of ``manifest.leaves``.

    A proof has one step per level from the leaf to the root, holding the concatenated sibling
    digests ``before`` and ``after`` the path at that node. It is empty if the dataset has a single
    leaf, and null for a position that is not in the manifest.
    """
    requested_trees = manifest.trees.join(
        requests.select("tree").distinct(), "tree", "semi"
    )
    requested_trees = materialize(
        requested_trees.selectExpr("0 AS tree", "rank", "tree AS member")
    )
    root = lit(manifest.root).cast("string")
    root_df = requests.sparkSession.range(0, 1, 1, 1).select(
        expr("int(id) AS tree"), root.alias("digest"), expr(_NO_STEPS).alias("path")
    )
    subroots = _descend_trees(manifest, requested_trees, root_df, manifest.top_levels)
    subroots = materialize(subroots.selectExpr("member AS tree", "digest", "path"))
    proof = transform(
        reverse("path"),
        lambda step: struct(
            *[lower(F.hex(step[s])).alias(s) for s in ("before", "after")]
        ),
    )
    requests = lookup(
        requests, subroots.selectExpr("tree", "digest AS subroot"), "tree"
    )
    return _descend_trees(manifest, requests, subroots, manifest.group_levels).select(
        *requests.columns, root.alias("root"), proof.alias("proof")
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Rehash each row of ``docs`` and verify it against the manifest's proof for its id.

    Returns the recorded ``leaf``, ``subroot``, ``root`` and ``proof``, the recomputed
    ``folded_root``, and ``verified``, which is true if the two roots match. If an id has several
    leaves, a row uses the one matching its hash and falls back to the first. Ids are matched
    null-safely. A row whose id is not in the manifest has no leaf or proof and is not verified.
    """
    id_key = struct("doc_id").alias("id")
    position = struct("tree", "rank", "leaf")
    by_id_and_leaf = manifest.leaves.groupBy(id_key, col("leaf").alias("found"))
    requests = materialize(
        docs.select(id_key, manifest.scheme.leaf().alias("found"))
        .transform(
            lookup, by_id_and_leaf.agg(F.min(position).alias("own")), ["id", "found"]
        )
        .transform(
            lookup,
            manifest.leaves.groupBy(id_key).agg(F.min(position).alias("first")),
            "id",
        )
        .select("id.doc_id", "found", coalesce("own", "first").alias("place"))
        .select("doc_id", "found", "place.*")
    )
    return (
        add_inclusion_proofs(manifest, requests)
        .withColumn("folded_root", compute_root_from_proof("found", "proof"))
        .withColumn("verified", expr("(folded_root = root) IS TRUE"))
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")
    )


def find_dataset_changes(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ids whose rows differ from the manifest, with counts ``n_recorded`` and ``n_found``.

    Inclusion proofs verify existing rows but cannot detect deleted or duplicated ones. ``change``
    is ``missing``, ``added``, ``altered`` if a row has content that was not recorded, or
    ``recounted`` if only the row counts differ. Ids are matched null-safely. The result is empty
    if and only if ``docs`` has exactly the recorded leaves, in any order.
    """
    recorded = manifest.leaves.selectExpr(
        "doc_id", "leaf", "1 AS n_recorded", "0 AS n_found"
    )
    found = docs.select("doc_id", manifest.scheme.leaf(), lit(0), lit(1))
    totals = [F.sum(name).alias(name) for name in ("n_recorded", "n_found")]
    changes = {
        "missing": col("n_found") == 0,
        "added": col("n_recorded") == 0,
        "altered": col("has_new_leaf"),
        "recounted": col("differs"),
    }
    flags = [
        "some(n_recorded = 0) AS has_new_leaf",
        "some(n_recorded != n_found) AS differs",
    ]
    by_leaf = recorded.union(found).groupBy("doc_id", "leaf").agg(*totals)
    return (
        by_leaf.groupBy("doc_id")
        .agg(*totals, *map(expr, flags))
        .select(
            "doc_id",
            first_matching_label(changes, None).alias("change"),
            "n_recorded",
            "n_found",
        )
        .dropna(subset="change")
    )


def find_damaged_records(manifest: Manifest) -> DataFrame:
    """Check the stored manifest's integrity and return each failing ``digest`` with its ``fault``.

    A record is ``corrupt`` if its children do not hash to its digest. A node or leaf is ``lost`` if
    it is referenced, as the root or as a child, but not stored, and ``stray`` if it is stored but
    not referenced. If there are no faults, the stored leaves are exactly those the root commits to.
    """
    nodes = manifest.nodes
    root = nodes.sparkSession.range(int(manifest.root is not None))
    is_corrupt = (
        "sha2(array_join(children, ''), 256) IS DISTINCT FROM digest AS corrupt"
    )
    digest_dfs = [
        root.select(
            lit(manifest.root).cast("string").alias("digest"), expr("true AS named")
        ),
        nodes.selectExpr("explode(children) AS digest", "true AS named"),
        nodes.selectExpr("digest", "true AS stored", is_corrupt),
        manifest.leaves.selectExpr("leaf AS digest", "true AS stored"),
    ]
    flags = [
        expr(f"some({name} IS TRUE) AS {name}")
        for name in ("named", "stored", "corrupt")
    ]
    faults = {"corrupt": col("corrupt"), "lost": ~col("stored"), "stray": ~col("named")}
    return (
        union_all(digest_dfs)
        .groupBy("digest")
        .agg(*flags)
        .select("digest", first_matching_label(faults, None).alias("fault"))
        .dropna(subset="fault")
    )


def dataset_manifest(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish a Merkle manifest of the documents; return each language's subroot and the root."""
    manifest = build_manifest(Database(spark, data_dir).read("documents"), output_dir)
    root = lit(manifest.root).cast("string").alias("root")
    return manifest.trees.select(
        col("tree.group").alias("lang"), "n_leaves", "subroot", root
    )


def manifest_check(
    spark: SparkSession, data_dir: DataDir, *, manifest: str
) -> DataFrame:
    """Verify every document against the manifest in a directory and flag those that changed."""
    docs = Database(spark, data_dir).read("documents")
    return verify_documents(docs, read_manifest(spark, manifest))


def manifest_audit(
    spark: SparkSession, data_dir: DataDir, *, manifest: str
) -> DataFrame:
    """List the documents deleted, added, modified or duplicated since a manifest was built.

    Raises ``ValueError`` if the manifest itself is inconsistent with its root.
    """
    stored_manifest = read_manifest(spark, manifest)
    if damaged := find_damaged_records(stored_manifest).first():
        raise ValueError(
            f"the manifest is damaged: {damaged.digest} is {damaged.fault}"
        )
    return find_dataset_changes(
        Database(spark, data_dir).read("documents"), stored_manifest
    )


def _load_manifest_version(version: Version) -> Manifest:
    summary = version.read("summary").first()
    scheme = MerkleScheme(tuple(summary.fields), summary.group, summary.fanout)
    return Manifest(
        scheme,
        summary.root,
        *_get_level_ranges(scheme, summary.n_trees, summary.largest_tree),
        leaves=version.read("leaves").drop("size"),
        trees=version.read("trees"),
        nodes=version.spark.read.schema(_NODES).parquet(
            table_path(version.folder, "nodes")
        ),
    )


def _get_level_ranges(
    scheme: MerkleScheme, n_trees: int, max_size: int | None
) -> tuple[range, range]:
    top_start = scheme.height(max_size or 0) + 1
    return range(1, top_start), range(top_start, top_start + scheme.height(n_trees))


def _split_into_bands(scheme: MerkleScheme, levels: range) -> list[range]:
    """Split ``levels`` into bands with the height of one bundle's subtree, lowest first."""
    depth = scheme.height(BUNDLE_SIZE)
    return [levels[start : start + depth] for start in range(0, len(levels), depth)]


def _rank_within_trees(
    df: DataFrame, order_by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a zero-based ``rank`` and ``size`` per ``tree``, and the tree sizes.

    A single range sort spreads a large tree across partitions, so the window over each tree only
    processes one count per partition.
    """
    id_columns = {"piece": spark_partition_id(), "rank": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy("tree", *order_by).withColumns(id_columns))
    tree_window = Window.partitionBy("tree")
    n_before = F.sum("n").over(tree_window.orderBy("piece")) - col("n")
    offsets = materialize(
        sorted_df.groupBy("tree", "piece")
        .agg(F.count("*").alias("n"), F.min("rank").alias("first"))
        .withColumns(
            {"shift": n_before - col("first"), "size": F.sum("n").over(tree_window)}
        )
    )
    ranked = lookup(sorted_df, offsets, ["tree", "piece"]).withColumn(
        "rank", expr("rank + shift")
    )
    return ranked.select(*df.columns, "rank", "size"), offsets.filter(
        "first + shift = 0"
    )


def _build_tree_levels(
    members: DataFrame, scheme: MerkleScheme, levels: range
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each tree's root ``digest`` and the node records, using one shuffle per band."""
    fanout, nodes = scheme.fanout, []
    for band in _split_into_bands(scheme, levels):
        bundles = members.groupBy(
            "tree", "size", expr(f"rank div {fanout ** len(band)} AS rank")
        )
        bundles = bundles.agg(
            expr("sort_array(collect_list((rank, digest))).digest AS digests")
        )
        for level in band:
            chunks = f"""transform(sequence(1, size(digests), {fanout}),
                                 first -> slice(digests, first, {fanout}))"""
            node = f"(sha2(array_join(run, ''), 256) AS digest, run AS children, {level} AS level)"
            has_level = f"size > {fanout ** levels.index(level)}"
            parents = expr(
                f"if({has_level}, transform({chunks}, run -> {node}), array())"
            )
            digests = expr(f"if({has_level}, level_{level}.digest, digests)")
            bundles = bundles.withColumn(f"level_{level}", parents).withColumn(
                "digests", digests
            )
        records = concat(*[f"level_{level}" for level in band]).alias("records")
        bundle_root = col("digests")[0].alias("digest")
        members = materialize(
            bundles.select("tree", "size", "rank", bundle_root, records)
        )
        nodes.append(members.select(inline("records")))
    return members, nodes


def _descend_trees(
    manifest: Manifest, requests: DataFrame, roots: DataFrame, levels: range
) -> DataFrame:
    """Traverse each tree from its root to the ranks in ``requests``, extending the ``path``.

    Each band of levels yields one path segment. The path prefix above a band is stored once per
    bundle and joined back afterwards, so the many rows at the lowest levels do not carry it through
    each join.
    """
    fanout = manifest.scheme.fanout

    def build_segments(band: range, prefixes: DataFrame) -> DataFrame:
        frontier = (
            requests.selectExpr(
                "tree", f"rank div {fanout ** (band.start - levels.start)} AS rank"
            )
            .groupBy("tree", expr(f"rank div {fanout ** len(band)} AS bundle"))
            .agg(collect_set("rank").alias("ranks"), expr(_NO_STEPS).alias("segment"))
            .join(prefixes.drop("path"), ["tree", "bundle"])
        )
        for level in reversed(band):
            frontier = _descend_level(
                manifest, frontier, level, fanout ** band.index(level)
            )
        return frontier.withColumn("rank", get("ranks", 0)).drop("ranks")

    def extend_paths(segments: DataFrame, prefixes: DataFrame) -> DataFrame:
        joined = lookup(segments, prefixes.drop("digest"), ["tree", "bundle"])
        return joined.withColumn("path", concat("path", "segment")).drop(
            "bundle", "segment"
        )

    lowest_band, *upper_bands = _split_into_bands(manifest.scheme, levels) or [levels]
    prefixes = roots.withColumn("bundle", lit(0).cast("long"))
    for band in reversed(upper_bands):
        prefixes = materialize(extend_paths(build_segments(band, prefixes), prefixes))
        prefixes = prefixes.withColumnRenamed("rank", "bundle")
    return extend_paths(
        lookup(requests, build_segments(lowest_band, prefixes), ["tree", "rank"]),
        prefixes,
    )


def _descend_level(
    manifest: Manifest, frontier: DataFrame, level: int, place_value: int
) -> DataFrame:
    """Expand the frontier by one level. Rows of trees too short for it pass through unchanged."""
    fanout = manifest.scheme.fanout
    siblings = f"""(unhex(array_join(slice(children, 1, digit), '')) AS before,
                      unhex(array_join(slice(children, digit + 2, {fanout}), '')) AS after)"""
    return (
        lookup(frontier, manifest.nodes.filter(col("level") == level), "digest")
        .selectExpr(
            "*", "posexplode(coalesce(children, array(digest))) AS (digit, child)"
        )
        .selectExpr(
            "tree",
            "bundle",
            "child AS digest",
            f"filter(ranks, rank -> rank div {place_value} % {fanout} = digit) AS ranks",
            f"if(children IS NULL, segment, array_append(segment, {siblings})) AS segment",
        )
        .filter(size("ranks") > 0)
    )
