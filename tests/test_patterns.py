"""Frequent item sets, rules and sequential patterns against brute-force enumeration on made-up data."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pyarrow.parquet as pq
from linkwatch.plans import monitor_jobs

# Made-up baskets and sequences.
BASKETS = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"], ["d"], ["a"], ["a", "b"]]
SEQS = [[["a"], ["b", "c"]], [["a", "b"], ["c"]], [["b"], ["a"], ["c"]], [["a"], ["c"]]]


def _contains(seq, pattern):
    i = 0
    for itemset in seq:
        if i < len(pattern) and set(pattern[i]) <= set(itemset):
            i += 1
    return i == len(pattern)


def test_location_tag_rules_match_brute_force(spark, sf0001):
    tags = ["action_code", "ext_svrip_status", "province", "isp"]
    columns = ["point_time", "country", "city", "count", *tags]
    points = {tuple(r.values()) for r in pq.read_table(sf0001 + "/location_points.parquet").select(columns).to_pylist()}
    freq = Counter()
    for *_, count, a, b, c, d in points:
        items = [f"{name}={value}" for name, value in zip(tags, (a, b, c, d))]
        for n in range(1, 5):
            for s in itertools.combinations(items, n):
                freq[frozenset(s)] += count
    expected = {
        (tuple(sorted(s - {y})), y): (n / freq[s - {y}], n)
        for s, n in freq.items() if len(s) > 1 for y in s if n / freq[s - {y}] >= 0.8
    }
    rows = monitor_jobs.location_tag_rules(spark, sf0001).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.confidence, r.freq) for r in rows}
    assert len(rows) == len(got) and got == expected and len(got) > 10
