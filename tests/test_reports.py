"""Reports over the sample tables, checked against each other and by brute force."""

from __future__ import annotations

from collections import defaultdict

from orderloom.plans import queries as q
from tests.conftest import SMALL


def test_pick_list_accounts_for_every_unit(spark):
    per_sku = q.sku_units_by_dispatch_date(spark, SMALL).collect()
    per_bin = q.pick_list_by_bin(spark, SMALL).collect()
    want = defaultdict(lambda: [0, []])
    bins = {r["sku_ref"].strip(): r["bin_location"].strip()
            for r in sorted(spark.read.parquet(f"{SMALL}/skus.parquet").collect(), key=lambda r: -r["sheet_row"])}
    for r in per_sku:
        slot = want[(r["dispatch_date"], bins.get(r["sku_key"], ""))]
        slot[0] += r["units"]
        slot[1].append(r["sku_key"])
    got = {(r["dispatch_date"], r["bin_location"]): [r["units"], r["sku_keys"]] for r in per_bin}
    assert got == {k: [u, sorted(keys)] for k, (u, keys) in want.items()}
    assert all(r["skus"] == len(r["sku_keys"]) for r in per_bin)
