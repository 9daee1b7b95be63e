"""Inferred data contracts and band choices on small tables whose right answers are plain to see."""

from __future__ import annotations
from towerlens.operators import quality as dq


def test_contract_has_one_row_per_column_and_constraint(spark):
    rows = [
        (i, "b" if i % 2 else "a ", None if i % 10 < 9 else 1.0, float("nan") if i < 25 else float(i), None, -float(i), f"n{i}")
        for i in range(100)
    ]
    table = spark.createDataFrame(
        rows, "id int, kind string, rare double, load_percentage double, nothing double, below double, name string"
    )
    found = {(r["column_name"], r["constraint"]): r["value"] for r in dq.infer_contract(table).collect()}
    assert found == {
        ("id", "type"): "int",
        ("id", "presence"): "1",
        ("id", "min"): "0",
        ("kind", "type"): "str",
        ("kind", "presence"): "1",
        ("kind", "domain"): "a ,b",
        # Filled in a tenth of the rows: too few to ask for any.
        ("rare", "type"): "float",
        ("rare", "domain"): "1.0",
        ("rare", "min"): "0",
        ("load_percentage", "type"): "float",
        ("load_percentage", "presence"): "0.55",
        ("load_percentage", "min"): "0",
        ("load_percentage", "max"): "100",
        ("nothing", "type"): "float",
        ("nothing", "domain"): "",
        ("below", "type"): "float",
        ("below", "presence"): "1",
        ("name", "type"): "str",
        ("name", "presence"): "1",
    }
