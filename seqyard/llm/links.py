"""Find links inside groups of rows, however large a group is.

Only connected components are wanted, so a group needs a forest of links, not all its pairs.  Groups
are cut into blocks of bounded size.  Each block also gets the group's first node, through which the
members of a usual group of near copies find together.  Nodes that did not reach that node's
component are then compared with every block, so no component is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import components, whole_groups, written

BLOCK = 256
#: For rows of one block: gives a function from a row and other rows to whether they are linked.
Linker = Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what is connected among rows 0 to n - 1.  A row that was reached is not compared again."""
    found, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = linked(i, left)
            new = left[hit].tolist()
            found += [(i, j) for j in new]
            queue += new
            left = left[~hit]
    return found


def group_links(rows: DataFrame, linker: Linker) -> DataFrame:
    """Edges ``a``, ``b`` whose components are those of all links inside the groups of ``rows``.

    ``rows`` has bigint columns ``group`` and ``node``, and whatever ``linker`` reads.
    """
    sizes = written(rows.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), F.min("node").alias("_first")), "sizes")
    blocks = F.ceil(F.col("_n") / BLOCK)
    home = F.pmod(F.xxhash64("node"), blocks)
    every = F.sequence(F.lit(0).cast("bigint"), blocks - 1)

    def in_blocks(df: DataFrame, work: Callable[[pd.DataFrame], list[tuple[int, int]]]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for own in whole_groups(batches, ["group", "_block"]):
                if len(own) > 1 and (found := work(own)):
                    node = own["node"].to_numpy()
                    a, b = np.array(found).T
                    yield pd.DataFrame({"a": node[a], "b": node[b]})
        near = df.repartition("group", "_block").sortWithinPartitions("group", "_block", "node")
        return written(near.mapInPandas(run, "a bigint, b bigint"), "links")

    sized = rows.join(sizes.where("_n > 1"), "group")
    placed = sized.withColumn("_block", F.explode(F.when(F.col("node") == F.col("_first"), every).otherwise(F.array(home))))
    links = in_blocks(placed.drop("_n", "_first"), lambda own: forest(len(own), linker(own)))
    if sizes.where(F.col("_n") > BLOCK).isEmpty():
        return links

    reached = written(components(links), "reached")
    large = (sized.where(F.col("_n") > BLOCK).join(reached, "node", "left")
             .join(reached.select(F.col("node").alias("_first"), F.col("component").alias("_main")), "_first", "left")
             .withColumns({"component": F.coalesce("component", "node"), "_main": F.coalesce("_main", "_first")}))
    apart = F.col("component") != F.col("_main")
    placed = (large.withColumn("_apart", apart)
              .withColumn("_block", F.explode(F.when(apart, every).otherwise(F.array(home))))
              .drop("_n", "_first", "_main"))

    def rest(own: pd.DataFrame) -> list[tuple[int, int]]:
        component, linked, found = own["component"].to_numpy(), linker(own), []
        for i in np.flatnonzero(own["_apart"].to_numpy()).tolist():
            others = np.flatnonzero(component != component[i])
            if len(others):
                found += [(i, j) for j in others[linked(i, others)].tolist()]
        return found

    return links.union(in_blocks(placed, rest))
