"""The manifest against trees built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from meterflow.llm.manifest import row_digest, verify_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def climb(digest, at, tree, proof):
    for nodes in tree[:-1]:
        sibling = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        proof.append(sibling)
        digest, at = sha(sibling + digest if at % 2 else digest + sibling), at // 2
    return digest


def test_digest_tells_missing_from_empty_values(spark):
    row = spark.sql("SELECT 12 AS a, 'né' AS b, '' AS c, CAST(NULL AS STRING) AS d").select(row_digest(*map(F.col, "abcd")))
    assert row.first()[0] == sha("2:123:né0:-")


@pytest.mark.parametrize("sizes", [{"en": 2100, None: 1, "de": 3, "": 1024, "é": 1025}, {"en": 5}, {"en": 1}])
def test_proofs_and_roots(spark, sizes):
    rows = [(n, branch, sha(f"{branch}{n}"), sha("changed") if n % 7 == 3 else sha(f"{branch}{n}"), "extra")
            for branch, size in sizes.items() for n in range(size)]
    found = verify_rows(spark.createDataFrame(rows[::-1], "n int, branch string, leaf string, present string, node string"),
                        id_col="n", branch_col="branch")
    branches = sorted(sizes, key=lambda b: (b is not None, (b or "").encode()))
    trees = {b: levels([r[2] for r in rows if r[1] == b]) for b in branches}
    top = levels([trees[b][-1][0] for b in branches])
    wanted = []
    for n, branch, leaf, present, _ in rows:
        proof = []
        folded = climb(climb(present, n, trees[branch], proof), branches.index(branch), top, proof)
        wanted.append((n, leaf, trees[branch][-1][0], top[-1][0], proof, folded, present == leaf))
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    a, b = sha("a"), sha("b")
    rows = spark.createDataFrame([(None, None, b, b), (None, None, b, b), (4, None, a, sha("x"))],
                                 "doc_id int, lang string, leaf string, present string")
    found = verify_rows(rows).collect()
    root = sha(sha(b + b) + sha(a))
    assert sorted((r.doc_id or 0, r.root, r.verified) for r in found) == [(0, root, True), (0, root, True), (4, root, False)]
    assert verify_rows(rows.limit(0)).collect() == []
