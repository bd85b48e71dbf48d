"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.common import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b`` bigint).

    In each round every node moves to the neighbour that comes first in a
    pseudo-random order of that round, and the links follow. A component
    shrinks by a constant factor on average, also if it is one long path, and
    ends as one node, its root. Rounds are written tables below ``folder``, so
    lineage stays short and nothing is gathered on the driver.
    """
    moves, turn = [], 0
    links = written(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), f"{folder}/links-0")
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), c.alias("node"))
        both = links.select("a", "b").union(links.select("b", "a"))
        move = written(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(order(F.col("b"))).alias("near"))
            .select("node", F.least("near", order(F.col("node")))["node"].alias("to")),
            f"{folder}/moves-{turn}",
        )
        moves.append(move)
        turn += 1
        moved = links.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        moved = moved.join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        links = written(
            moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            f"{folder}/links-{turn}",
        )
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0].select("node", F.col("to").alias("root"))
    for move in moves[1:]:
        step = move.select(F.col("node").alias("root"), "to")
        found = found.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return found
