"""Connected components of a graph whose nodes are 64-bit ids.

Every node carries the smallest id it has heard of. In each round it hears its neighbours' labels, then
takes its label's own label, so that chains shorten geometrically. Only one row per node
and one per link ever travel. Labels are written after each round, and rounds end only when no
label has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node."""
    both = written(links.select("a", "b").unionAll(links.select("b", "a"))
                   .where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least("node", F.min("b")).alias("component")), "labels")
    changed = True
    while changed:
        # Labels are as many as the nodes, so they are dealt out and never sent to everyone.
        heard = (both.join(labels.hint("merge"), F.col("b") == F.col("node"))
                 .groupBy("a").agg(F.min("component").alias("heard")))
        new = (labels.join(heard.hint("merge"), F.col("node") == F.col("a"))
               .select("node", F.col("component").alias("old"),
                       F.least("component", "heard").alias("next")))
        hop = labels.select(F.col("node").alias("next"), F.col("component").alias("hop"))
        labels = written(new.join(hop.hint("merge"), "next", "left")
                         .select("node", "old", F.least("next", "hop").alias("component")), "labels")
        changed = not labels.where("component <> old").isEmpty()
        labels = labels.select("node", "component")
    return labels
