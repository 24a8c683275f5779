"""One-to-one matching: always the best possible pair of rows that are both still free."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from kopilka.plans.common import materialize


def match_in_order(pairs: DataFrame, left: str, right: str, order: list[str], carried: tuple[str, ...] = ()) -> DataFrame:
    """Picks pairs one at a time, the smallest by ``order``, ``left`` and ``right`` first; no side is used twice.

    ``pairs`` has every possible pair, and ``carried`` columns stay with it.  A pair that is the smallest of both its sides is sure to be
    picked, whatever happens elsewhere, so each round picks all such pairs at once and leaves out
    what they used up.  The best pair of a side is a partial aggregate, so no
    group of pairs is gathered in one place, and each round is written before the next.
    """
    best = F.min(F.struct(*order, left, right, *carried)).alias("best")
    free, picked = materialize(pairs.select(left, right, *order, *carried)), []
    while True:
        mutual = free.groupBy(left).agg(best).select("best").join(free.groupBy(right).agg(best).select("best"), "best")
        picked.append(materialize(mutual.select("best.*")))
        if picked[-1].isEmpty():
            return reduce(DataFrame.unionByName, picked)
        free = materialize(free.join(picked[-1].select(left), left, "left_anti").join(picked[-1].select(right), right, "left_anti"))
