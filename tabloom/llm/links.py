"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.spread import join_spread, loop_tables, settled


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has one link to a smaller one or is the centre of such links."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: each linked node but the smallest of its component, and that smallest.

    Links (``a``, ``b``) are redrawn in turns, to the smallest neighbour of either
    end, until every component is a star.  No step gathers the neighbours of a
    node in one task, and the number of links never grows.
    """
    with loop_tables(links.sparkSession) as rewritten:
        links = rewritten(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct())
        while not _are_stars(links):
            # Larger neighbours of a node go to its smallest neighbour ...
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = rewritten(both.groupBy("a").agg(F.min("b").alias("least"))
                            .select(F.col("a").alias("b"), F.least("a", "least").alias("least")))
            links = rewritten(join_spread(links, least, ["b"])
                            .select("a", F.col("least").alias("b")).distinct())
            # ... and then the node with its smaller neighbours.
            least = rewritten(links.groupBy("a").agg(F.min("b").alias("least")))
            links = rewritten(join_spread(links, least, ["a"]).select(
                F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                  F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                .alias("link")).select("link.*").where("a <> b").distinct())
        return settled(links)
