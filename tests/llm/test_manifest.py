"""The dataset hash tree against a plain recomputation. All documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from premises.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes: list[str]) -> list[list[str]]:
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([digest(*rows[-1][i : i + 3]) for i in range(0, len(rows[-1]), 3)])
    return rows


def path(rows: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    before, after = [], []
    for row in rows[:-1]:
        first = place // 3 * 3
        before.append("".join(row[first:place]))
        after.append("".join(row[place + 1 : first + 3]))
        place //= 3
    return before, after


def expected(rows: list[tuple]) -> list[tuple]:
    """Leaf, source root, root, path and root of the received document, for rows of distinct ids."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0])) for s in sources]
    trees = [levels([leaf(r[:5]) for r in g]) for g in groups]
    top = levels([t[-1][0] for t in trees])
    found = []
    for n, (group, tree) in enumerate(zip(groups, trees)):
        for place, row in enumerate(group):
            before, after = (a + b for a, b in zip(path(tree, place), path(top, n)))
            folded = leaf((*row[:4], row[5]))
            for left, right in zip(before, after):
                folded = digest(left, folded, right)
            found.append((row[0], leaf(row[:5]), tree[-1][0], top[-1][0], before, after, folded, folded == top[-1][0]))
    return found


def test_tree_equals_a_plain_recomputation(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)  # several tiers even for few documents
    monkeypatch.setattr(manifest, "BLOCK", 3)
    rows = [(i, "big", "en", i, f"text {i}\n", f"text {i}" if i % 2 else f"text {i}\n") for i in range(0, 60, 2)]
    rows += [(i, "odd", None, None, None, None) for i in (1, 3, 5, 7)] + [(None, None, "fr", 3, "é\n𝄞", "é𝄞"), (9, "", "fr", 0, "", None), (11, "é", "fr", 0, "", "")]
    rows += [(1000 + i, f"s{i}", "en", 1, "same", "same") for i in range(9)]
    found = manifest.verified_copy(spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("root", F.lit("clash")))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(rows), key=str)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a", "en", 1, "x", "x")] * 4 + [(1, "a", "en", 1, "y", "x")]
    found = manifest.verified_copy(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 5 and sum(r["verified"] for r in found) == 4
    assert manifest.verified_copy(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_version_shares_untouched_nodes():
    base = manifest.block_root([str(i) for i in range(9)], 2)
    version = manifest.with_leaf(base, 4, 2, "other")
    assert version.digest != base.digest
    assert version.children[0] is base.children[0] and version.children[2] is base.children[2]
    assert version.children[1].children[0] is base.children[1].children[0]
