"""Class-1 classification metrics from confusion counts.

Undefined values are 0, never null: each denominator is guarded with
``greatest`` so ANSI division never sees a zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

F1_EPSILON = 1e-6


def accuracy(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    return (tp + tn) / F.greatest(tp + tn + fp + fn, F.lit(1))


def precision(tp: Column, fp: Column) -> Column:
    return tp / F.greatest(tp + fp, F.lit(1))


def recall(tp: Column, fn: Column) -> Column:
    return tp / F.greatest(tp + fn, F.lit(1))


def f1_score(p: Column, r: Column) -> Column:
    return (F.lit(2.0) * p * r) / F.greatest(p + r, F.lit(F1_EPSILON))
