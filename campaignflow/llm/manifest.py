"""A Merkle manifest of a dataset: one hash for all of it, and a proof for every document.

The documents of a source are the leaves of a tree, in order of their id, and the sources' roots
are the leaves of a last tree.  Every node is labelled with the interval of leaf ranks it
covers.  Intervals nest, so a node's parent is the one of the next level that contains its
interval, and its siblings are what the parent covers beyond it.  A document can later be
checked against the one hash with its proof alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.operators.numbering import number_rows
from campaignflow.session import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its text, or as - if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", columns: Sequence[str] = COLUMNS,
                   fanout: int = 16, received: Mapping[str, str] | None = None) -> DataFrame:
    """The leaf of every document, the roots above it, and its proof.

    Returns the id, ``leaf`` (hash of ``columns``), ``received_leaf`` (the same with the columns that
    ``received`` names in place of others), ``subroot`` (of the document's source), ``root`` (of the
    dataset) and ``proof``: per level from the leaf to the root, the hashes ``before`` and ``after`` the node
    among up to ``fanout`` neighbours, joined.

    Documents without a source are a source of their own, which comes first.  Rows that share an id
    stand next to each other in order of their hash, and null ids come first.  An empty table gives no rows.

    A node has at most ``fanout`` children, and proofs go down level by level, so that no join has
    a key of more rows, however large a source is.
    """
    received = received or {}
    leaf = leaf_hash([F.col(c) for c in columns])
    changed = [~F.col(c).eqNullSafe(F.col(r)) for c, r in received.items()]
    arrived = F.when(reduce(Column.__or__, changed), leaf_hash([F.col(received.get(c, c)) for c in columns])).otherwise(leaf) if changed else leaf
    leaves = materialize(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("hash"), arrived.alias("received_leaf")))
    levels = _levels(number_rows(leaves, ["tree"], ["id", "hash"]), fanout)

    subroots = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "level", "hash")
    above = _levels(number_rows(subroots, ["tree"], ["source"]), fanout)
    whole = _roots(above).select("tree", "level", F.array().cast(PROOF).alias("proof"), F.struct(F.col("hash").alias("root")).alias("top"))
    subroots = materialize(_leaf_proofs(above, whole, fanout).select(
        F.col("source").alias("tree"), "level", "proof", F.struct(F.col("hash").alias("subroot"), "top.root").alias("top")))
    return _leaf_proofs(levels, subroots, fanout).select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "received_leaf", "top.subroot", "top.root", "proof")


def verify_documents(docs: DataFrame, received: Mapping[str, str], **options) -> DataFrame:
    """Check documents as they arrived against the manifest of what they should be.

    ``received`` maps columns to the columns that hold their values on arrival; the options are
    those of ``build_manifest``.  Returns the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all
    hashes of the proof), ``folded_root`` (from the document as it arrived) and ``verified``.
    """
    manifest = build_manifest(docs, received=received, **options)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest.select(
        manifest.columns[0], "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def _levels(numbered: DataFrame, fanout: int) -> list[DataFrame]:
    """Nodes of all trees from the leaves up: ``tree``, the ranks [``lo``, ``hi``) they cover, ``hash`` and ``children``."""
    rank = F.col("number") - 1
    levels = [materialize(numbered.withColumns({"lo": rank, "hi": rank + 1}).drop("number"))]
    while True:
        width = fanout ** len(levels)
        nodes = (levels[-1].groupBy("tree", F.expr(f"lo div {width}").alias("bucket"))
                 .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "hash"))).alias("children"))
                 # A first node with one child covers a tree that is complete already.
                 .where("bucket > 0 or size(children) > 1"))
        nodes = materialize(nodes.select(
            "tree", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join(F.transform("children", lambda c: c["hash"]), ""), 256).alias("hash"), "children"))
        if nodes.isEmpty():
            return levels
        levels.append(nodes)


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree, and its level."""
    first = (nodes.where("lo = 0").select("tree", F.struct(F.lit(level).alias("level"), "hash").alias("top")) for level, nodes in enumerate(levels))
    return reduce(DataFrame.unionByName, first).groupBy("tree").agg(F.max("top").alias("top")).select("tree", "top.*")


def _leaf_proofs(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """Leaves with ``proof`` and with ``top`` of their root.

    Level by level from the top, each node joins the one that contains its interval and takes over
    the proof from there.  ``roots`` says where the proof of each tree's root begins.
    """
    parents = None
    for level in range(len(levels) - 1, -1, -1):
        bucket = F.expr(f"lo div {fanout ** (level + 1)}")
        # A root is contained in nothing but the whole tree.
        no_children = F.array().cast("array<struct<lo: bigint, hi: bigint, hash: string>>")
        around = roots.where(F.col("level") == level).select(
            "tree", F.lit(0).cast("bigint").alias("lo"), F.lit((1 << 63) - 1).alias("hi"), no_children.alias("children"), "proof", "top")
        if parents is not None:
            around = around.unionByName(parents.select(around.columns))
        around = around.select(F.col("tree").alias("in_tree"), bucket.alias("in_bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                               F.col("children").alias("run"), F.col("proof").alias("above"), "top")
        within = ((F.col("tree") == F.col("in_tree")) & (bucket == F.col("in_bucket"))
                  & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to")))
        before = F.filter("run", lambda c: c["hi"] <= F.col("lo"))
        after = F.filter("run", lambda c: c["lo"] >= F.col("hi"))
        joined = [F.array_join(F.transform(side, lambda c: c["hash"]), "") for side in (before, after)]
        own = F.when(F.size("run") > 0, F.array(F.struct(joined[0].alias("before"), joined[1].alias("after")))).otherwise(F.array().cast(PROOF))
        parents = levels[level].join(around, within).withColumn("proof", F.concat(own, "above").cast(PROOF)).drop(
            "in_tree", "in_bucket", "from", "to", "run", "above")
    return parents
