"""A Merkle manifest: one root digest for a table, and for each row the proof that it belongs to it.

Rows are leaves, in order inside their section. Every three neighbours are hashed
into their parent until one node is left; the sections' roots are joined likewise. The
trees are stored as aligned blocks of ``LEVELS`` levels, whose roots are the leaves of the
next tier's blocks. Inside a block the nodes lie in van Emde Boas order: the tree is
split at half its height again and again and each part is stored in one piece, so that a
leaf's path touches few neighbourhoods whatever the size of a cache line or page.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermocline.llm.common import cut_lineage

ARITY = 3
LEVELS = 8
PATH = "array<struct<left:string,right:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values in turn: ``-`` for a null, else the UTF-8 byte count, a colon and the value."""
    shown = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in shown]), 256)


def tree_size(levels: int) -> int:
    return (ARITY ** levels - 1) // (ARITY - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of one depth (the root's is 0) lie in a stored tree of ``levels`` levels."""
    at = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
        else:
            below = ARITY ** (depth - top)
            at = at + tree_size(top) + index // below * tree_size(levels - top)
            index, depth, levels = index % below, depth - top, levels - top
    return at


def store_tree(leaves: np.ndarray, levels: int) -> np.ndarray:
    """Hash ``leaves`` (hexadecimal digests) up to one root and store all nodes; places without a node stay empty."""
    nodes, row = np.zeros(tree_size(levels), "S64"), leaves
    for depth in range(levels - 1, -1, -1):
        nodes[address(levels, depth, np.arange(len(row)))] = row
        text = row.tobytes()
        row = np.array([sha256(text[a:a + 64 * ARITY]).hexdigest() for a in range(0, len(text), 64 * ARITY)], "S64") if depth else row
    return nodes


def siblings(nodes: np.ndarray, levels: int, leaves: int, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests left and right of each leaf's ancestors below the root, [leaf, level], the leaf's own level first."""
    sides = np.zeros((2, len(index), levels - 1), f"S{64 * (ARITY - 1)}")
    for step, depth in enumerate(range(levels - 1, 0, -1)):
        run = index[:, None] // ARITY * ARITY + np.arange(ARITY)
        found = np.where(run < leaves, nodes[address(levels, depth, np.minimum(run, leaves - 1))], b"")
        for side, chosen in enumerate((run < index[:, None], run > index[:, None])):
            parts = np.where(chosen, found, b"")
            for k in range(ARITY):
                sides[side, :, step] = np.char.add(sides[side, :, step], parts[:, k])
        index, leaves = index // ARITY, -(-leaves // ARITY)
    return sides[0], sides[1]


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``at``, the gapless place of each row in its section by rank, then digest.

    Rows are dealt to ranges of (section, rank), so a section may cover many
    ranges; places follow from the rows that earlier ranges hold of it.
    """
    order = [F.asc_nulls_first(c) for c in ("section", "rank", "digest")]
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("line", F.monotonically_increasing_id())
    lines = cut_lineage(sorted_rows.withColumn("range", F.shiftright("line", 33)))
    held = lines.groupBy("section", "range").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("section").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    base = held.select("section", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(base, ["section", "range"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "range", "shift", "rank")


def build_tiers(leaves: DataFrame, height: int = LEVELS) -> list[DataFrame]:
    """Store the trees over ``leaves`` (section, at, digest): per tier a table section, block, leaves, levels, nodes, root.

    A block has ``height`` levels, or fewer where it holds its whole section. The last tier has
    one block for each section, which holds its root.
    """
    width = ARITY ** (height - 1)

    def build(table: pa.Table) -> pa.Table:
        part = table.sort_by("at")
        block = part["at"][0].as_py() // width
        levels = height
        while not block and levels > 1 and ARITY ** (levels - 2) >= len(part):
            levels -= 1
        nodes = store_tree(np.array(part["digest"].to_pylist(), "S64"), levels)
        return pa.table({"section": [part["section"][0].as_py()], "block": [block], "leaves": [len(part)], "levels": [levels],
                         "nodes": [nodes.tobytes()], "root": [nodes[0].decode()]})

    tiers = []
    while True:
        grouped = leaves.select("section", "at", "digest").groupBy("section", F.floor(F.col("at") / width))
        tiers.append(cut_lineage(grouped.applyInArrow(build, "section string, block long, leaves long, levels long, nodes binary, root string")))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        leaves = tiers[-1].select("section", F.col("block").alias("at"), F.col("root").alias("digest"))


def add_paths(items: DataFrame, tiers: list[DataFrame], above: DataFrame, height: int = LEVELS) -> DataFrame:
    """Add to ``items`` (section, at, ...) their path to the root, and the columns that ``above`` has for their section.

    ``above`` has section and path, which goes on from the section's root.
    """
    known = above.withColumn("at", F.lit(0).cast("long"))
    for k in range(len(tiers) - 1, -1, -1):
        blocks = tiers[k].drop("root").join(known.withColumnRenamed("at", "block"), ["section", "block"])
        own = items if k == 0 else tiers[k - 1].select("section", F.col("block").alias("at"))
        known = _spread_paths(own, blocks, [c for c in above.columns if c not in ("section", "path")], ARITY ** (height - 1))
    return known


def _spread_paths(items: DataFrame, blocks: DataFrame, extra: list[str], width: int) -> DataFrame:
    schema = StructType([*items.schema, *blocks.select(*extra, "path").schema])

    def spread(own: pa.Table, block: pa.Table) -> pa.Table:
        if not len(own):
            return own.schema.empty_table()
        stored = {name: block[name][0].as_py() for name in block.column_names}
        nodes = np.frombuffer(stored["nodes"], "S64")
        sides = siblings(nodes, stored["levels"], stored["leaves"], own["at"].to_numpy() % width)
        columns = []
        for name, side in zip(("left", "right"), sides):
            rest = np.array([p[name] for p in stored["path"]], f"S{64 * (ARITY - 1)}")
            columns.append(np.concatenate([side, np.tile(rest, (len(own), 1))], axis=1))
        steps = pa.StructArray.from_arrays([pa.array(c.ravel()).cast(pa.string()) for c in columns], ["left", "right"])
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * columns[0].shape[1]), steps)
        for name in extra:
            own = own.append_column(name, pa.array([stored[name]] * len(own), block.schema.field(name).type))
        return own.append_column("path", path)

    left = items.groupBy("section", F.floor(F.col("at") / width))
    return left.cogroup(blocks.groupBy("section", F.col("block"))).applyInArrow(spread, schema)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def prove_rows(rows: DataFrame, section: Column, rank: Column, digest: Column, height: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and add each row's subroot (its section's), root and path.

    Sections go in byte order, a null one first; rows in a section by ``rank``, a null one
    first, then digest. Repeated rows are leaves of their own. Input columns with the
    name of a result are replaced. An empty table has no root and gives no rows.
    """
    own = [F.col(f"`{c}`").alias(c) for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    named = F.coalesce(F.concat(F.lit("="), section.cast("string")), F.lit(""))
    leaves = cut_lineage(number_rows(rows.select(F.struct(*own).alias("row"), named.alias("section"), rank.alias("rank"), digest.alias("digest"))))
    tiers = build_tiers(leaves, height)
    roots = tiers[-1].select(F.lit("").alias("section"), F.col("section").alias("rank"), F.col("root").alias("digest"), F.col("section").alias("of"))
    sections = cut_lineage(number_rows(roots))
    upper = build_tiers(sections, height)
    top = upper[-1].select("section", "root", F.array().cast(PATH).alias("path"))
    above = add_paths(sections, upper, top, height).select(F.col("of").alias("section"), F.col("digest").alias("subroot"), "root", "path")
    return add_paths(leaves, tiers, cut_lineage(above), height).select("row.*", "subroot", "root", "path")


def document_digest(text: str | Column = "text") -> Column:
    """The leaf of a document: its id, source, language, length and ``text``."""
    return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text) if isinstance(text, str) else text)


def prove_documents(docs: DataFrame) -> DataFrame:
    """``prove_rows`` for documents that have their digest in the column leaf, by source and id."""
    return prove_rows(docs, F.col("source"), F.col("doc_id"), F.col("leaf"))
