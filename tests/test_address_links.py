"""Licenses in crowded places are linked without a row for every pair."""

from __future__ import annotations

from premises.plans.address_links import link_licenses_to_addresses


def _rows_of_joins(plan) -> list[int]:
    """Output rows of every join in a plan that has run."""
    kind = plan.nodeName()
    if kind == "AdaptiveSparkPlan":
        return _rows_of_joins(plan.executedPlan())
    if kind.endswith("QueryStage"):
        return _rows_of_joins(plan.plan())
    rows = [plan.metrics().apply("numOutputRows").value()] if "Join" in kind else []
    children = plan.children()
    return rows + [n for i in range(children.size()) for n in _rows_of_joins(children.apply(i))]


def test_crowded_place_is_searched_without_a_row_for_every_pair(spark):
    point = "struct<x: double, y: double>"
    licenses = spark.createDataFrame([(i, f"{i} ELM ST", (500.0 + i / 10, 500.0)) for i in range(100)], f"lic_id long, address string, point {point}")
    points = spark.createDataFrame([(i, f"{i} ELM ST", (500.0, 500.0 + i / 10)) for i in range(100)], f"addr_id long, full_add string, point {point}")
    linked = link_licenses_to_addresses(licenses, points)
    assert {(r["lic_id"], r["addr_id"], r["edits"]) for r in linked.collect()} == {(i, i, 0) for i in range(100)}
    assert max(_rows_of_joins(linked._jdf.queryExecution().executedPlan())) <= 9 * 100
