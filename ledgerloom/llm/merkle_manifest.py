"""Merkle manifest of a table: a proof for every row that leads from its digest to one root.

Rows of one group (a language, say) form a tree in id order, and the groups' roots form the
tree above. Trees are cut into superblocks of consecutive nodes. Going up, each superblock
becomes one node of the next tier. Going down, the nodes of a superblock are cogrouped with
the siblings that their common ancestors need, and one task finishes the local tree, joins the
proofs and folds them. No task holds more than one superblock, however large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.prefix import global_offsets
from ledgerloom.session import checkpoint_root

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that one superblock covers; it holds up to 2**SPAN nodes.
SPAN = 10
#: In a proof, the side of the node on which its sibling stands, before the sibling's digest.
LEFT, RIGHT, ALONE = "<", ">", "="

_NODE = "tree long, nodes long, position long, digest string"
_PROOF = "tree long, position long, proof array<string>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its value; null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings of a proof in a row."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), ""), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], nodes: int) -> list[list[str]]:
    """All levels of a superblock in a tree of so many nodes, up to its single top."""
    out = [digests]
    for _ in range(min(SPAN, (nodes - 1).bit_length())):
        digests = [_digest("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
        out.append(digests)
    return out


def _siblings(levels: list[list[str]], i: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        j = i ^ 1
        out.append(ALONE if j >= len(level) else (LEFT if j < i else RIGHT) + level[j])
        i >>= 1
    return out


def fold(digest: str, proof: Sequence[str]) -> str:
    """The root that a digest and its proof lead to."""
    for step in proof:
        digest = _digest(step[1:] + digest if step[0] == LEFT else digest + step[1:])
    return digest


def _top(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    nodes, first = int(block["nodes"].iloc[0]), int(block["position"].iloc[0])
    top = _levels(block["digest"].tolist(), nodes)[-1]
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "nodes": -(-nodes >> SPAN) if nodes > 1 else 1,
                         "position": first >> SPAN, "digest": top})


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The given nodes, then the tops of their superblocks, and so on until every tree has one node."""
    tiers = [nodes]
    while len(tiers) == 1 or largest > 1:
        blocks = tiers[-1].select("tree", "nodes", "position", "digest").groupBy("tree", F.shiftright("position", SPAN))
        tiers.append(blocks.applyInPandas(_top, _NODE).checkpoint())
        largest = -(-largest >> SPAN)
    return tiers


def _prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    above = outer["proof"].iloc[0].tolist()
    levels = _levels(nodes["digest"].tolist(), int(nodes["nodes"].iloc[0]))
    return nodes.assign(proof=[_siblings(levels, i) + above for i in range(len(nodes))])


def _proofs(nodes: DataFrame, outer: DataFrame, finish=_prove, schema: str = _PROOF) -> DataFrame:
    """Cogroup every superblock of nodes with the proof of its top."""
    blocks = nodes.withColumn("block", F.shiftright("position", SPAN)).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "position")).applyInPandas(
        lambda inner, above: finish(inner, above)[[c.split()[0] for c in schema.split(", ")]], schema)


def merkle_manifest(documents: DataFrame, fields: Sequence[str] = FIELDS, id_column: str = "doc_id",
                    tree_column: str = "lang", found: Mapping[str, Column] | None = None) -> DataFrame:
    """Give every row its digest, its proof, and the root that its present content leads to.

    Rows of one ``tree_column`` value form a tree in the order of their ids. Two consecutive nodes
    become one on the next level; a last single one is digested alone. Trees follow each other
    in the order of their value, null first. ``found`` names fields whose present content may
    differ from what the manifest records, with the columns that hold it.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof`` (siblings from the leaf up, each after its side),
    ``folded_root`` (from the present content) and ``verified``, whether that equals the root. Null ids come
    first in their tree; rows that repeat an id follow each other by digest and have a leaf each. An empty
    table gives an empty result, and other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    recorded = [F.col(f) for f in fields]
    present = [(found or {}).get(f, F.col(f)) for f in fields]
    rows = documents.select(F.col(id_column).alias("id"), F.col(tree_column).alias("value"),
                            row_digest(recorded).alias("digest"), row_digest(present).alias("now"), F.lit(1).alias("one"))
    ranked = global_offsets(rows, [F.col(c).asc_nulls_first() for c in ("value", "id", "digest", "now")], "one", "rank")
    sizes = ranked.groupBy("value").agg(F.min("rank").alias("begin"), F.count("*").alias("nodes"), F.lit(1).alias("one"))
    trees = global_offsets(sizes, [F.col("value").asc_nulls_first()], "one", "tree").drop("one")
    largest, n_trees = trees.agg(F.max("nodes"), F.count("*")).first()
    leaves = (ranked.join(trees.withColumnRenamed("value", "of"), F.col("value").eqNullSafe(F.col("of")))
              .select("id", "tree", "nodes", (F.col("rank") - F.col("begin")).alias("position"), "digest", "now").checkpoint())

    tiers = _tiers(leaves, largest or 1)
    subroots = tiers[-1].select("tree", F.col("digest").alias("subroot"))
    upper = _tiers(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("nodes"),
                                   F.col("tree").alias("position"), F.col("subroot").alias("digest")), n_trees)
    top = upper[-1].first()
    root = top.digest if top else ""

    outer = upper[-1].select("tree", "position", F.array().cast("array<string>").alias("proof"))
    for tier in reversed(upper[:-1]):
        outer = _proofs(tier, outer)
    outer = outer.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "proof")
    for tier in reversed(tiers[1:-1]):
        outer = _proofs(tier, outer)

    def finish(inner: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        out = _prove(inner, above)
        return out.assign(subroot=above["subroot"].iloc[0], root=root, leaf=out["digest"],
                          folded_root=[fold(d, p) for d, p in zip(out["now"], out["proof"], strict=True)])

    kind = leaves.schema["id"].dataType.simpleString()
    proved = _proofs(leaves, outer.join(subroots, "tree"), finish,
                     f"id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_column)
