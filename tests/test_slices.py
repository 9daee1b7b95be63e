"""Pattern rules that look at other columns, and rules on nested slices, against plain loops over the rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import pytest

from tests.oracle import assert_same
from towerlens.operators import quality as dq
from towerlens.operators.slices import Slice, check_slices
from towerlens.plans import quality

WEEKS = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in (0, 1, 3, 4)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_nested_slices_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(quality.check_nested_slices(spark, data), data, quality.CHECK_NESTED_SLICES_SQL) > 100


def test_patterns_match_a_loop(spark, odd_dir, medium_dir):
    for folder in (odd_dir, medium_dir):
        found = {r["week_date"]: r for r in quality.check_patterns(spark, folder).collect()}
        rows = spark.read.parquet(f"{folder}/weekly_counters.parquet").select("week_date", "cell_name", "site_id").collect()
        failing: dict = {r["week_date"]: [] for r in rows}
        for r in rows:
            if not re.match(re.escape(r["site_id"] or "") + "_", r["cell_name"].strip()):
                failing[r["week_date"]].append(r["cell_name"])
        assert {w: (r["failures"], r["failing_values"]) for w, r in found.items()} == {
            w: (len(v), sorted(set(v), key=str.encode)) for w, v in failing.items()
        }


def test_inserted_text_is_literal(spark):
    # Made-up values that hold every kind of special character.
    odd = ["a.b", r"a\Eb", "(x", "[y]", "a*", "$^", "x|y", "a-z", "é+", "#", "", None, "{2}", r"\d"]
    rows = [(f" {v or ''}_1", v) for v in odd] + [("axb_1", "a.b"), (None, "a"), ("zz", r"\w")]
    table = spark.createDataFrame(rows, "name string, part string")
    failed = dq.pattern_failures(table, "name", "#part#_[0-9]#unknown#")
    assert [r[0] for r in table.select(failed).collect()] == [False] * len(odd) + [True, None, True]
    cut = spark.createDataFrame([("bcd!", "abcde"), ("abcd", "abcde"), ("", "a")], "name string, part string")
    assert [r[0] for r in cut.select(dq.pattern_failures(cut, "name", "#part[1:3]#")).collect()] == [False, True, False]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up rows of four weeks with nulls and rare values."""
    draw = random.Random(9)
    some = [(draw.choice(WEEKS), draw.choice(["x", "y", "z", None]), draw.choice("aab"), draw.choice(["k", "l", None]), draw.choice([1.0, 2.0, 50.0, None])) for _ in range(300)]
    return [r for r in some if not (r[0] == WEEKS[1] and r[1] == "z")]


def test_every_check_works_in_a_slice_of_a_slice(spark, rows):
    rules = [
        *(("presence", "kind", "0.7"), ("range", "size", "2:"), ("domain", "kind", "k"), ("pattern", "kind", "#name#|k"), ("size_ratio", "*", "0.9:1.2")),
        *(("drift", "kind", "0.1"), ("top_share", "kind", "0.5"), ("distinctness", "name", "gt:0.1"), ("group_size", "name", "20"), ("unique", "name,kind", "")),
        *(("mapping", "name", "kind"), ("entity_turnover", "name", "0:0"), ("outliers", "size", "1")),
    ]
    table = spark.createDataFrame(rows, "week date, area string, name string, kind string, size double")
    tree = (Slice("known", "area", drop=("y",), inner=(Slice("z", "area", take=("z", "y"), rules=tuple(rules)), Slice("lost", "nowhere", rules=tuple(rules)))),)
    found = {(r["check_name"], r["week"]): (r["observed"], r["failed"]) for r in check_slices(table, tree, "week").collect()}
    expected = {}
    for i, week in enumerate(WEEKS):
        own = [r for r in rows if r[0] == week and r[1] == "z"]
        before = [r for r in rows if i and r[0] == WEEKS[i - 1] and r[1] == "z"]
        if not own:
            continue
        kinds, names, sizes = [r[3] for r in own if r[3]], [r[2] for r in own], [r[4] for r in own if r[4]]
        share = len(kinds) / len(own)
        expected["presence", week] = share, share < 0.7
        for check, n in (("range", sizes.count(1.0)), ("domain", len(own) - kinds.count("k")), ("pattern", kinds.count("l"))):
            expected[check, week] = n, n > 0
        top = max(Counter(kinds).values())
        expected["top_share", week] = top / len(kinds), top / len(kinds) > 0.5
        distinct = len(set(names)) / len(own) if len(set(names)) > 1 else 0.0
        expected["distinctness", week] = distinct, distinct <= 0.1
        group = max(Counter(names).values())
        expected["group_size", week] = group, group > 20
        repeated = sum(n > 1 for n in Counter((r[2], r[3]) for r in own).values())
        expected["unique", week] = repeated, repeated > 0
        several = sum(len({r[3] for r in own if r[2] == name and r[3]}) > 1 for name in set(names))
        expected["mapping", week] = several, several > 0
        mean = sum(sizes) / len(sizes)
        deviation = (sum((x - mean) ** 2 for x in sizes) / (len(sizes) - 1)) ** 0.5
        far = max(mean - min(sizes), max(sizes) - mean)
        expected["outliers", week] = far, far > deviation
        if before:
            ratio = len(own) / len(before)
            expected["size_ratio", week] = ratio, not 0.9 <= ratio <= 1.2
            then = [r[3] for r in before if r[3]]
            moved = max(abs(kinds.count(k) / len(kinds) - then.count(k) / len(then)) for k in "kl")
            expected["drift", week] = moved, moved > 0.1
            turned = len(set(names) ^ {r[2] for r in before})
            expected["entity_turnover", week] = turned, turned > 0
    assert len({week for _, week in expected}) == 3 and found.keys() == expected.keys()
    for key, (observed, failed) in expected.items():
        assert found[key] == (pytest.approx(observed), failed), key
    assert check_slices(table, (), "week").count() == 0
