"""A Merkle manifest of a corpus: one digest that vouches for every document.

The documents of a source, by doc_id, are the leaves of that source's tree,
and the roots of the sources, by name, those of one more tree. A parent is the
SHA-256 of up to 16 children and keeps a copy of the hash state from before
each child. To check a document, its own digest is put in place of the leaf:
the state before it is resumed with that digest and the siblings to its right,
and so on up to the root.

A task builds three levels over up to 4,096 neighbours. Only digests leave the
first pass over the documents, so a source that holds most of the corpus is
many such blocks, and what is sent down to a block is the path above it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.common import written
from demandcast.session import new_run_folder

WIDTH = 16
BLOCK = WIDTH**3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODES = "tree string, pos bigint, n bigint, digest string"
STEPS = "array<struct<slot: int, run: string>>"


class Parent:
    """The digest of a run of children, with the hash states that let any child be replaced."""

    def __init__(self, children: list[bytes]):
        state, self.before = hashlib.sha256(), []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.children = children
        self.right = [b"".join(children[i + 1:]) for i in range(len(children))]
        self.siblings = [b"".join(children[:i]) + right for i, right in enumerate(self.right)]

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest this parent would have with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update(child + self.right[slot])
        return state.hexdigest().encode()


def grow(digests: list[bytes], n: int) -> list[list[Parent]]:
    """The levels that one block has in a tree of ``n`` nodes: up to three, none above a lone node."""
    levels = []
    while n > 1 and len(levels) < 3:
        levels.append([Parent(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)])
        digests, n = [p.digest for p in levels[-1]], -(-n // WIDTH)
    return levels


def _sorted_block(table: pa.Table) -> tuple[pa.Table, int, list[list[Parent]]]:
    table = table.sort_by("pos")
    n = table.column("n")[0].as_py()
    return table, n, grow([d.encode() for d in table.column("digest").to_pylist()], n)


def _top(table: pa.Table) -> pa.Table:
    table, n, levels = _sorted_block(table)
    digest = levels[-1][0].digest.decode() if levels else table.column("digest")[0].as_py()
    return pa.table({"tree": table.column("tree")[:1], "pos": pa.array([table.column("pos")[0].as_py() // BLOCK]),
                     "n": pa.array([-(-n // BLOCK)]), "digest": [digest]})


def _steps(levels: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """Parents from a place of a block upwards, each with the slot that the path takes."""
    found = []
    for level in levels:
        found.append((level[place // WIDTH], place % WIDTH))
        place //= WIDTH
    return found


def _above(table: pa.Table) -> list[tuple[Parent, int]]:
    steps = table.column("steps")[0].as_py()
    cut = lambda run: [run[i:i + 64].encode() for i in range(0, len(run), 64)]
    return [(Parent(cut(s["run"])), s["slot"]) for s in steps]


def _send_down(table: pa.Table, above: pa.Table) -> pa.Table:
    """The whole path above each node of a block."""
    table, _, levels = _sorted_block(table)
    rest = above.column("steps")[0].as_py()
    steps = [[{"slot": slot, "run": b"".join(p.children).decode()} for p, slot in _steps(levels, i)] + rest
             for i in range(table.num_rows)]
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.string())]))
    return pa.table({"tree": table.column("tree"), "block": table.column("pos"), "steps": pa.array(steps, kind)})


def _prove(table: pa.Table, above: pa.Table) -> pa.Table:
    """Fold every leaf of a block up to the root, with the digest that was found for it."""
    table, _, levels = _sorted_block(table)
    above_steps = _above(above)
    rest = b"".join(p.siblings[slot] for p, slot in above_steps)
    proofs, folded = [], []
    for place, digest in enumerate(table.column("found").to_pylist()):
        own, digest = _steps(levels, place), digest.encode()
        proofs.append(hashlib.sha256(b"".join([p.siblings[slot] for p, slot in own] + [rest])).hexdigest())
        for parent, slot in own + above_steps:
            digest = parent.fold(slot, digest)
        folded.append(digest.decode())
    return pa.table({"tree": table.column("tree"), "doc_id": table.column("doc_id"), "leaf": table.column("digest"),
                     "proof_sha256": proofs, "folded_root": folded})


def leaf_digest(**instead) -> F.Column:
    """SHA-256 of a document's fields, each with its length in bytes before it, ``-`` for null."""
    values = [instead.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values
    )), 256)


def in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``pos``, the place within their ``tree`` by ``order``, and ``n``, the size of the tree.

    Rows are sorted across partitions, so no task has to hold a whole tree.
    """
    ranged = written(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)),
        folder,
    )
    runs = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("n"),
    )
    return ranged.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"pos div {BLOCK}")).groupBy("tree", "block")


def _levels(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes, those three levels up, and so on until each tree has one."""
    found = [nodes]
    while len(found) == 1 or not found[-1].where("n > 1").isEmpty():
        found.append(written(_blocks(found[-1]).applyInArrow(_top, NODES), f"{folder}-{len(found)}"))
    return found


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path above each node of the lowest of ``levels``, from the paths above the highest one's blocks."""
    for nodes in reversed(levels):
        above = _blocks(nodes.select("tree", "pos", "n", "digest")).cogroup(above.groupBy("tree", "block")).applyInArrow(
            _send_down, f"tree string, block bigint, steps {STEPS}"
        )
    return above


@dataclass
class Manifest:
    """The trees of a corpus, as written tables."""

    documents: list[DataFrame]
    sources: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The digest of the whole corpus; None if it has no documents."""
        top = self.sources[-1].first()
        return top.digest if top else None

    def subroots(self) -> DataFrame:
        """``source, subroot`` of every source."""
        return self.documents[-1].select(_source().alias("source"), F.col("digest").alias("subroot"))


def _source() -> F.Column:
    return F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))


def build_manifest(docs: DataFrame, found: str = "text") -> Manifest:
    """Digest every document and build the trees above.

    ``found`` names the column with the text that a copy of the corpus has for
    the document; ``check_documents`` compares it. A null source is a source of
    its own and comes first; the others go by their UTF-8 bytes. Documents
    without doc_id come first in their source, and those with the same one go
    by digest. Other columns don't matter.
    """
    work = new_run_folder(docs.sparkSession, "manifest")
    own = leaf_digest()
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), "doc_id",
        own.alias("digest"), (own if found == "text" else leaf_digest(text=F.col(found))).alias("found"),
    )
    documents = _levels(in_order(leaves, ["doc_id", "digest", "found"], f"{work}/leaves"), f"{work}/documents")
    roots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    return Manifest(documents, _levels(in_order(roots, ["source"], f"{work}/roots"), f"{work}/sources"))


def check_documents(docs: DataFrame, found: str = "text") -> DataFrame:
    """Prove for every document that the root vouches for the text found for it, or doesn't.

    Returns ``source, doc_id, leaf, subroot, root, proof_sha256`` (of all
    siblings from the leaf to the root), ``folded_root`` and ``verified``.
    ``build_manifest`` says how ``found``, nulls and ties are treated. An empty
    table gives an empty result.
    """
    manifest = build_manifest(docs, found)
    none, first = F.expr(f"cast(array() as {STEPS})").alias("steps"), F.lit(0).cast("bigint").alias("block")
    top = manifest.sources[-1].select("tree", first, none)
    roots = manifest.sources[0].select("source", F.col("pos").alias("block"))
    above = _paths(manifest.sources[:-1], top).join(roots, "block").select(F.col("source").alias("tree"), first, "steps")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    proved = _blocks(manifest.documents[0]).cogroup(
        _paths(manifest.documents[1:-1], above).groupBy("tree", "block")
    ).applyInArrow(_prove, f"tree string, doc_id {id_type}, leaf string, proof_sha256 string, folded_root string")
    return (
        proved.join(manifest.documents[-1].select("tree", F.col("digest").alias("subroot")), "tree")
        .withColumn("root", F.lit(manifest.root))
        .select(_source().alias("source"), "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                (F.col("folded_root") == F.col("root")).alias("verified"))
    )
