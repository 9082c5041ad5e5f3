"""The search for the nearest text finds all that comparing every pair finds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from premises.operators import similar_text


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("cells", [40, 4_000_000])
def test_closest_equals_comparing_all_pairs(monkeypatch, cells):
    monkeypatch.setattr(similar_text, "CELLS", cells)
    pick = random.Random(5)
    for most in (1, 2, 4, 7, 11):
        for in_order in (True, False):
            asked, listed = (["".join(pick.choices("AB CÉ", k=pick.randrange(10))) for _ in range(n)] for n in (12, 60))
            listed = sorted(listed) if in_order else listed
            expected = []
            for i, a in enumerate(asked):
                needed = [edits(a, b) for b in listed]
                expected += [(i, j, n) for j, n in enumerate(needed) if n == min(needed) <= most]
            assert sorted(similar_text.closest(asked, listed, most)) == sorted(expected)


def test_far_texts_are_found_in_any_number_of_groups_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_text, "GROUP_BITS", 2)
    monkeypatch.setattr(similar_text, "BLOCK", 2)
    listed = [f"{n} {street} ST {city}" for n in (7, 12, 340) for street in ("Elm", "OAK") for city in ("VALE", "COPPER BEND")]
    asked = ["12 elm st", "34 OAK ST COPPER BEND", "340 OAK", "Z" * 40, "", None]
    near = similar_text.nearest_text(
        spark.createDataFrame([(a,) for a in asked], "asked string"),
        spark.createDataFrame([(t, i) for i, t in enumerate(listed)], "listed string, id int"),
        "listed",
        F.substring_index("asked", " ", 1) == F.substring_index("listed", " ", 1),
    )
    expected = {(None, None, None, None)}
    for a in asked[:-1]:
        best = min((edits(a.upper(), t.upper()), a.split(" ")[0] != t.split(" ")[0], t) for t in listed)
        expected.add((a, best[0], best[2], listed.index(best[2])))
    assert {tuple(r) for r in near.collect()} == expected
