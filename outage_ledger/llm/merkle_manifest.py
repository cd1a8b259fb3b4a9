"""Fingerprint a dataset with hash trees, and prove every document's place in them.

Each document is a leaf.  The leaves of a source, by id, form a tree in which
every run of ``FANOUT`` neighbours has one parent, up to one root; the roots
of the sources form a tree of their own.  The last root stands for the whole
dataset.  A document's proof lists the siblings on its way there, so anyone
who holds the document and the root can check it without the other documents.

Proofs are built by pointer jumping.  Every node first points to its parent and
holds the siblings next to it; joining the nodes with themselves doubles the
distance they point to and appends the siblings on the way.  A tree of a
billion leaves takes five such steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import written

FANOUT = 3
# Tables up to this size are sent to all tasks; larger ones are joined by shuffling.
MOST_BROADCAST_BYTES = 8 << 20
# One level of a proof in memory.
STEP_BYTES = 128

PROOF = "array<struct<left:binary,right:binary>>"


def digest(*columns: Column) -> Column:
    """SHA-256 of the columns' texts, one after the other, in lower-case hex."""
    return F.sha2(F.concat(*columns), 256)


def leaf_digest(text: Column | None = None, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> Column:
    """Digest of a document: each column as its length in bytes, ``:`` and its value, or ``-`` for a null.

    ``text`` replaces the column of that name.
    """

    def field(name: str) -> Column:
        value = (text if name == "text" and text is not None else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*(field(c) for c in columns))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level and left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.lower(F.hex(F.concat(s["left"], s["right"])))), ""))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when it is combined with the siblings in ``proof``."""
    hex_text = lambda x: F.lower(F.hex(x))
    return F.aggregate(proof, leaf, lambda node, s: digest(hex_text(s["left"]), node, hex_text(s["right"])))


def _numbered(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``i``, their number within the tree by ``place`` and digest (from 0), and ``n``, the tree's size.

    The rows are sorted as a whole, so a tree with a third of them is spread
    over many tasks.  Within a task the sorted rows have consecutive numbers;
    only the first number and the count of each tree and task are added up.
    """
    task = F.shiftright("at", 33).alias("task")
    ordered = written(spark, leaves.orderBy("tree", "place", "digest").withColumn("at", F.monotonically_increasing_id()), "merkle-sorted")
    tree = Window.partitionBy("tree")
    parts = ordered.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    parts = parts.select("tree", "task", (F.col("first") - before).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return ordered.withColumn("task", task).join(parts, ["tree", "task"]).select(
        "tree", (F.col("at") - F.col("shift")).alias("i"), "n", "digest", "row"
    )


def _ancestor(i: Column, levels: int) -> Column:
    return F.floor(i / F.lit(FANOUT**levels)).cast("long")


def _sized(table: DataFrame, steps: int) -> DataFrame:
    """``table``, to be broadcast if its proofs of ``steps`` levels are small enough."""
    return F.broadcast(table) if table.count() * steps * STEP_BYTES <= MOST_BROADCAST_BYTES else table


def _grown(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Build the trees level by level.

    Returns the leaves and the inner nodes, each with the siblings beside it
    as a ``proof`` of one step, the roots, and the height of the tallest tree.
    """
    level = written(spark, _numbered(spark, leaves), "merkle-leaves")
    no_row = F.lit(None).cast(level.schema["row"].dataType).alias("row")
    joined = lambda nodes: F.unhex(F.array_join(F.transform(nodes, lambda x: x["digest"]), ""))
    roots = level.where("n = 1").select("tree", "digest")
    nodes = level.where("n = 1").select("tree", F.lit(0).alias("level"), "i", "row", "digest", F.array().cast(PROOF).alias("proof"))
    most, height = level.agg(F.max("n")).first()[0] or 1, 0
    while most > 1:
        runs = level.where("n > 1").groupBy("tree", "n", _ancestor(F.col("i"), 1).alias("run"))
        runs = written(spark, runs.agg(F.array_sort(F.collect_list(F.struct("i", "digest", "row"))).alias("nodes")), "merkle-level")
        siblings = F.transform("nodes", lambda x, k: F.struct(
            x["i"].alias("i"), x["row"].alias("row"), x["digest"].alias("digest"),
            F.array(F.struct(
                joined(F.slice("nodes", F.lit(1), k)).alias("left"), joined(F.slice("nodes", k + 2, F.lit(FANOUT))).alias("right")
            )).alias("proof"),
        ))
        nodes = nodes.unionByName(runs.select("tree", F.lit(height).alias("level"), F.inline(siblings)))
        level = runs.select(
            "tree", F.col("run").alias("i"), F.ceil(F.col("n") / FANOUT).alias("n"),
            F.sha2(F.array_join(F.transform("nodes", lambda x: x["digest"]), ""), 256).alias("digest"), no_row,
        )
        roots = roots.unionByName(level.where("n = 1").select("tree", "digest"))
        most, height = -(-most // FANOUT), height + 1
    return nodes.where("level = 0"), nodes.where("level > 0").drop("row", "digest"), roots, height


def tree_proofs(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prove each leaf's place in its tree.

    ``leaves`` has ``tree``, ``place`` (the leaf's order), ``digest`` and
    ``row``, which is carried along.  Returns ``tree``, ``digest``, ``row`` and
    ``proof`` of every leaf, and ``tree`` and ``digest`` of every root.
    """
    leaves, nodes, roots, height = _grown(spark, leaves)
    reach = 1
    while reach < height:
        # Pointers of length `reach` lead from leaves and from every second of these levels to the levels between.
        ahead = nodes.where(F.col("level") % (2 * reach) == reach).select(
            F.col("tree").alias("to_tree"), F.col("level").alias("to_level"), F.col("i").alias("to_i"), F.col("proof").alias("rest")
        )

        def jumped(behind: DataFrame, ahead: DataFrame) -> DataFrame:
            met = (F.col("tree") == F.col("to_tree")) & (F.col("level") + reach == F.col("to_level")) & (_ancestor(F.col("i"), reach) == F.col("to_i"))
            steps = F.concat("proof", F.coalesce("rest", F.array().cast(PROOF)))
            return behind.join(_sized(ahead, reach), met, "left").withColumn("proof", steps).drop("to_tree", "to_level", "to_i", "rest")

        leaves = jumped(leaves, ahead.where(F.col("to_level") == reach))
        if 2 * reach < height:
            nodes = written(spark, jumped(nodes.where(F.col("level") % (2 * reach) == 0), ahead), "merkle-nodes")
        reach *= 2
    return leaves.select("tree", "digest", "row", "proof"), roots


def dataset_manifest(spark: SparkSession, docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``claimed``, ``subroot``, ``root`` and ``proof`` of every document.

    ``claimed`` is any column to carry along, such as the digest of another
    copy of the document.  ``proof`` leads from the leaf by way of ``subroot``,
    its source's root, to ``root``.  Null sources form a tree of their own;
    null ids come first; repeated rows are leaves of their own.  An empty
    table has an empty manifest.
    """
    # A null sorts before all sources, and joins.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("place"), leaf_digest().alias("digest"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed")).alias("row"),
    )
    proofs, subroots = tree_proofs(spark, leaves)
    sources, top = tree_proofs(spark, subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("row")))
    root = top.first()
    sources = sources.select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("rest"))
    return proofs.join(_sized(sources, 4), "tree").select(
        "row.doc_id", F.col("digest").alias("leaf"), "row.claimed", "subroot", F.lit(root and root.digest).cast("string").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )


def tampering_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its digests and proof, and whether a copy that lost its line breaks still leads to the root.

    The copy is damaged where the checksum of the id is even, to show that
    the proofs tell damaged documents from sound ones.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    copy = leaf_digest(F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    return (
        dataset_manifest(spark, docs, claimed=copy)
        .withColumn("folded_root", folded_root(F.col("claimed"), F.col("proof")))
        .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                (F.col("folded_root") == F.col("root")).alias("verified"))
    )
