"""Place rows on shards by a hierarchical weighted hash tree.

A key descends from region to rack to shard.  At each level every child draws a number from the
key's hash and the child's name, stretched by the child's weight, and the smallest draw wins.  A
child's draw does not depend on its siblings, so a changed weight moves keys only into or out of
that child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .work import numbered, table, text_or_empty, written


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  ``shard`` is set on leaves; others weigh as much as their children."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def layout(shards: int, founding: int = 16) -> Node:
    """Equal shards: the first 16 in two regions of two racks, every later one in a region of its own.

    A new region changes no weight below the other regions, so a further shard takes keys only
    into itself.
    """
    first = [Node(f"shard{i}", shard=i) for i in range(min(shards, founding))]
    racks = [tuple(first[i::4]) for i in range(4)]
    regions = [Node(f"region{r}", tuple(Node(f"rack{k}", racks[k]) for k in (2 * r, 2 * r + 1) if racks[k]))
               for r in range(2)]
    later = [Node(f"region-of-{i}", (Node(f"rack-of-{i}", (Node(f"shard{i}", shard=i),)),))
             for i in range(founding, shards)]
    return Node("all", tuple(r for r in [*regions, *later] if r.children))


def draw(key: Column, node: Node) -> Column:
    """Exponential draw with the node's weight as its rate: of several, each is least that often."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(even) / F.lit(node.weight)


def place(key: Column, tree: Node) -> Column:
    """The shard of ``key``.  Null is a key like any other."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(key, tree.children[0])
    least = F.array_min(F.array(*[F.struct(draw(key, c).alias("d"), F.lit(i).alias("i"))
                                  for i, c in enumerate(tree.children)]))["i"]
    return _choose(least, [place(key, c) for c in tree.children])


def _choose(number: Column, options: list[Column]) -> Column:
    chosen = F.when(number == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        chosen = chosen.when(number == i, option)
    return chosen


def shard_rows(docs: DataFrame, key: str, tree: Node, name: str = "shard") -> DataFrame:
    """Add ``name``, the shard that ``tree`` gives to the column ``key``; all else stays as it is."""
    return docs.withColumn(name, place(F.col(key), tree).cast("int"))


def documents_on_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and its place there, and its shard after one more has joined.

    Documents keep their shard by doc_id whatever their text; repeated and null ids are placed
    alike.  Null texts count as empty.
    """
    docs = spark.read.parquet(table(tables_dir, "documents"))
    data = text_or_empty("text").cast("binary")
    sized = docs.select("doc_id", (F.octet_length(data) + 1).cast("bigint").alias("size"),
                        F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shard_rows(shard_rows(sized, "doc_id", layout(shards)), "doc_id", layout(shards + 1), "grown_shard")
    return numbered(written(placed, "placed"), ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
