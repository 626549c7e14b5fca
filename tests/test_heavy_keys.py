"""A join that splits heavy keys returns what a plain join does."""

from __future__ import annotations

import pytest

from ledgerworks.operators.heavy_keys import heavy_keys, join_facts
from tests.conftest import canonical


@pytest.mark.parametrize("how", ["inner", "left"])
def test_same_rows_as_a_plain_join(spark, how):
    keys = [1] * 4000 + [2] * 30 + list(range(3, 3000)) + [None] * 5
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, row long")
    facts = spark.createDataFrame([(k, f"fact {k}") for k in (1, 3, 7, 5000)], "key long, fact string")
    heavy = heavy_keys(rows, ["key"])
    assert sorted(r.key for r in heavy.collect()) == [1, 2]
    found = join_facts(rows, facts, ["key"], heavy, how).select("key", "row", "fact")
    assert canonical(found.collect()) == canonical(rows.join(facts, "key", how).select("key", "row", "fact").collect())
