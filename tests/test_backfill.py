"""Backfills in offset order, and chains of key changes."""

import json
import os

import pytest

from changeloom.plans import feeds, history
from changeloom.streaming.backfill import backfill


def test_chains_of_key_changes_end_where_a_walk_does(spark):
    # Made-up ids: a long chain, two that meet, one that leads into a circle, and a circle of its own.
    edges = {i: i + 1 for i in range(100, 137)} | {1: 3, 2: 3, 3: 4} | {10: 11, 11: 12, 12: 13, 13: 11} | {20: 21, 21: 20} | {30: 30}
    expected = set()
    for start in set(edges) - set(edges.values()):
        path = [start]
        while path[-1] in edges and edges[path[-1]] not in path:
            path.append(edges[path[-1]])
        expected.add((start, path[-1], len(path) - 1))
    found = history.chain_ends(spark.createDataFrame(list(edges.items()), "src int, dst int"))
    assert sorted(tuple(r) for r in found.select("start_id", "cur", "hops").collect()) == sorted(expected)
