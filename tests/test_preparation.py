"""Preparation jobs against SQL over the sample tables, including the odd copy of the tables."""

from __future__ import annotations

from tests.oracle import assert_same
from towerlens.functions.codes import fold_text
from towerlens.plans import preparation


def test_inventory_name_pattern(spark, medium_dir):
    assert_same(preparation.inventory_name_pattern(spark, medium_dir), medium_dir, preparation.INVENTORY_NAME_PATTERN_SQL)


def test_inventory_name_pattern_on_odd_rows(spark, odd_dir):
    assert_same(preparation.inventory_name_pattern(spark, odd_dir), odd_dir, preparation.INVENTORY_NAME_PATTERN_SQL)


def test_province_keys_fold_every_script(spark):
    # Made-up spellings of four names: full-width, Greek, Cyrillic and Latin, with odd spaces.
    pairs = [("ＡＢ１", "ab1"), ("Αθήνα", "αθηνα"), ("Й\u0301 край", "и  краи "), ("\u00a0Île-de\tFrance", "ILE-DE FRANCE"), (None, None)]
    table = spark.createDataFrame(pairs, "a string, b string")
    keys = table.select(fold_text("a"), fold_text("b")).collect()
    assert all(r[0] == r[1] for r in keys) and keys[3][0] == "ILE-DE FRANCE" and keys[4][0] is None


def test_copies_are_dropped_without_moving_the_counters_again(spark, small_dir):
    # Dealing the rows by all their columns would move them once more for each step of the report.
    plan = preparation.series_exclusion_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not [line for line in dealt if "week_period" in line]
