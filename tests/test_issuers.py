"""Issuer groups by hand: chains, share classes and filers on their own."""

from __future__ import annotations

import random

from fundlens.operators.issuers import issuer_groups
from tests.helpers import bag, table


def test_long_chain_is_one_group(spark):
    order = list(range(1, 161))
    random.Random(1).shuffle(order)
    rows = [(k, cik, f"T{k + step}", "CHAIN") for k, cik in enumerate(order) for step in (0, 1)]
    rows += [(900, 500, "X", "ONE"), (901, 501, "X", "TWO"), (902, 501, "X-B", "TWO"), (903, 700, "Y", "ALONE"), (904, None, "Y", None), (905, 800, None, None)]
    found = bag(issuer_groups(table(spark, "ticker_directory", rows)).select("cik", "group_id", "group_size").collect())
    assert found == bag([(c, 1, 160) for c in order] + [(500, 500, 2), (501, 500, 2), (700, 700, 1)])
