"""A Merkle manifest of a table: one root digest that changes if any row does, with a proof for each row.

Rows are hashed into a tree per group, two nodes at a time, and the groups' subroots into the root. The
tree is stored as rows that link to their parent. A stored level spans ``SPAN`` levels of hashing: each
row holds the siblings that it meets on the way to its parent, so a table of a billion rows has three
stored levels. A recursive query then climbs from every row to the root. On the way it collects the
siblings and folds them with the digest that the row has now. A changed row ends at another root.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from meterflow.llm.texts import stage

#: Levels of hashing from a stored node to its parent, and the nodes below one parent.
SPAN = 10
BLOCK = 1 << SPAN
#: Nodes have about 500 bytes, so up to this many (those of 100 million rows) are sent to every task.
BROADCAST_NODES = 100_000

NODE = "struct<tree: string, level: int, branch: string, position: bigint>"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT id, digest AS leaf, siblings AS proof, {fold_leaf} AS folded, parent,
           CAST(NULL AS STRING) AS subroot, CAST(NULL AS STRING) AS root
    FROM {{leaves}}
    UNION ALL
    SELECT {hint} c.id, c.leaf, concat(c.proof, n.siblings), {fold_node}, n.parent,
           coalesce(c.subroot, n.subroot), n.digest
    FROM climb c JOIN {{nodes}} n ON n.node = c.parent
)
SELECT id, leaf, subroot, root, transform(proof, s -> lower(hex(s))) AS proof, folded AS folded_root
FROM climb WHERE parent IS NULL
"""


def fold(digest: str, position: str, siblings: str) -> str:
    """SQL for the digest reached from a node by hashing it with its siblings; odd positions have theirs on the left."""
    return f"""aggregate({siblings}, named_struct('digest', {digest}, 'at', {position}),
        (node, s) -> named_struct('digest', sha2(IF(node.at % 2 = 1, lower(hex(s)) || node.digest,
                                                    node.digest || lower(hex(s))), 256), 'at', node.at DIV 2),
        node -> node.digest)"""


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text, or ``-`` if missing."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def number_rows(rows: DataFrame, branch: str, order: list[str]) -> DataFrame:
    """Adds each row's ``position`` in its branch by ``order`` (missing values first), and the branch's ``total``.

    Rows are sorted across all tasks, so a branch may hold any share of them; a task's rows are then
    counted per branch, and positions follow from the counts of the tasks before it.
    """
    order = [F.asc_nulls_first(name) for name in (branch, *order)]
    placed = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumns({"_task": F.spark_partition_id(), "_nth": F.monotonically_increasing_id()}), "manifest-order")
    of_branch = Window.partitionBy("_branch")
    before = of_branch.orderBy("_of_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy(F.col("_task").alias("_of_task"), F.col(branch).alias("_branch"))
              .agg(F.count("*").alias("_n"), F.min("_nth").alias("_first"))
              .withColumns({"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "total": F.sum("_n").over(of_branch)}))
    same = (F.col("_task") == F.col("_of_task")) & F.col(branch).eqNullSafe(F.col("_branch"))
    return placed.join(counts, same).select(
        *rows.columns, (F.col("_nth") - F.col("_first") + F.col("_before")).alias("position"), "total")


def hash_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds to the nodes below one parent their siblings on the way up, and the parent's digest."""
    nodes = nodes.sort_values("position")
    digests, siblings = nodes["digest"].tolist(), [[] for _ in range(len(nodes))]
    for level in range(min(SPAN, (int(nodes["total"].iloc[0]) - 1).bit_length())):
        for at, path in enumerate(siblings):
            other = at >> level ^ 1
            path.append(bytes.fromhex(digests[other]) if other < len(digests) else b"")
        digests = [hashlib.sha256("".join(digests[at:at + 2]).encode()).hexdigest() for at in range(0, len(digests), 2)]
    return nodes.assign(siblings=siblings, top=digests[0])


def build(rows: DataFrame, tree: str) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of a tree over numbered rows, and the top node of each branch."""
    levels, tops = [], []
    most = rows.agg(F.max("total")).first()[0] or 0
    while True:
        block = F.floor(F.col("position") / BLOCK)
        schema = StructType([*rows.schema, StructField("siblings", ArrayType(BinaryType())), StructField("top", StringType())])
        parent = F.struct(F.lit(tree).alias("tree"), F.lit(len(levels) + 1).alias("level"), "branch", block.alias("position"))
        hashed = stage(rows.groupBy("branch", block).applyInPandas(hash_block, schema)
                       .withColumn("parent", parent.cast(NODE)), "manifest-nodes")
        levels.append(hashed.drop("top"))
        rows = hashed.filter(F.col("position") % BLOCK == 0).select(
            F.col("parent").alias("node"), "branch", F.col("top").alias("digest"), F.col("parent.position").alias("position"),
            F.ceil(F.col("total") / BLOCK).alias("total"))
        tops.append(rows.filter("total = 1"))
        rows, most = rows.filter("total > 1"), -(-most // BLOCK)
        if most <= 1:
            return levels, reduce(DataFrame.unionByName, tops)


def verify_rows(rows: DataFrame, id_col: str = "doc_id", branch_col: str = "lang", leaf_col: str = "leaf",
                present_col: str = "present") -> DataFrame:
    """Builds the manifest of the digests in ``leaf_col`` and checks those in ``present_col`` against it.

    One row for each row of ``rows``: its id, ``leaf``, ``subroot`` of its branch, ``root``, ``proof`` (the digests of
    its siblings from the leaf up), ``folded_root`` (the root that the present digest leads to) and ``verified``.
    Leaves stand in their branch by id; a missing id or branch comes first, rows with the same id follow each other by
    leaf. Other columns are ignored. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    leaves = rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{branch_col}`").cast("string").alias("branch"),
                         F.col(f"`{leaf_col}`").alias("digest"), F.col(f"`{present_col}`").alias("present"))
    (leaves, *inner), subroots = build(number_rows(stage(leaves, "manifest-leaves"), "branch", ["id", "digest"]), "branches")
    outer, root = build(number_rows(subroots.select("node", F.lit(None).cast("string").alias("branch"), "digest",
                                                    F.col("branch").alias("of")), "branch", ["of"]).drop("of"), "root")
    link = ["node", "digest", "position", "siblings", "parent"]
    nodes = [level.select(*link, F.lit(None).cast("string").alias("subroot")) for level in (*inner, *outer[1:])]
    nodes.append(outer[0].select(*link, F.col("digest").alias("subroot")))
    nodes.append(root.select("node", "digest", "position", F.array().cast("array<binary>").alias("siblings"),
                             F.lit(None).cast(NODE).alias("parent"), F.lit(None).cast("string").alias("subroot")))
    nodes = stage(reduce(DataFrame.unionByName, nodes), "manifest")
    query = CLIMB.format(fold_leaf=fold("present", "position", "siblings"),
                         fold_node=fold("c.folded", "n.position", "n.siblings"),
                         hint="/*+ BROADCAST(n) */" if nodes.count() <= BROADCAST_NODES else "")
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = stage(spark.sql(query, leaves=leaves, nodes=nodes), "manifest-proofs")
    finally:
        spark.conf.set(limit, before)
    return climbed.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
