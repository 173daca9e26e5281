"""Buyer models against an independent solver and against tastes that are known."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillroll.operators.ranking import positions
from tillroll.plans.cleaning import clean_rows

SCHEMA = "user_id string, order_id string, date date, total_amount double"


def _features(rows, day):
    found = defaultdict(list)
    for user, order, date, amount in rows:
        if date < day:
            found[user].append((order, date, amount))
    return {
        user: [math.log1p((day - max(d for _, d, _ in r)).days), math.log1p(len({o for o, *_ in r} - {None})), math.log1p(sum(a for *_, a in r))]
        for user, r in found.items()
    }


def _newton(rows):
    """The same model fitted by Newton's method on the whole table."""
    end = max(r[2] for r in rows) + dt.timedelta(days=1)
    cutoff = end - dt.timedelta(days=90)
    before, later = _features(rows, cutoff), {r[0] for r in rows if r[2] >= cutoff}
    x, y = np.array(list(before.values())), np.array([float(u in later) for u in before])
    mean, spread = x.mean(axis=0), x.std(axis=0, ddof=1)
    spread[spread == 0] = np.inf
    x = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    w, penalty = np.zeros(4), np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ w)
    return {u: 1 / (1 + math.exp(-(w[0] + (np.array(f) - mean) / spread @ w[1:]))) for u, f in _features(rows, end).items()}


def test_positions(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), F.lit("a").alias("y")).repartition(7)
    assert all(r.x == 999 - r.position for r in positions(rows, F.col("x").desc()).collect())
    assert positions(rows.limit(0), F.col("x")).count() == 0
