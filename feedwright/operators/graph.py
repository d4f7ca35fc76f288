"""Connected components over records that share keys (e-mail, phone, ...).

Records and keys form a bipartite graph.  Every record points to a record of
its component, at first itself.  A round finds the smallest pointer among the
records that share a key, hands it to the record and to the record it pointed
to, and then lets every pointer jump to its pointer's pointer, so a chain
shortens by more than half each round.  The loop ends only when no pointer
changes; just the count of changes reaches the driver.  Each round is partial
aggregations and joins on keys, which adaptive execution splits when one key
holds a large share of the records.  Its pointers are written as a reliable
checkpoint, which cuts the lineage and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.workspace import shared_dir


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Component label per node.

    ``edges`` has one row per (node, key) link; ``node`` values must be
    orderable (a struct works).  Nodes without keys should appear with a NULL
    key.  Returns ``node`` and ``label``: the smallest node of its component."""
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint(eager=True)
    keyed = links.where(F.col("k").isNotNull())
    # First pointers: the smallest node that shares a key.
    smallest = keyed.groupBy("k").agg(F.min("n").alias("p"))
    first = keyed.join(smallest, "k").groupBy("n").agg(F.min("p").alias("p"))
    lone = links.groupBy("n").agg(F.count("k").alias("c")).where("c = 0").select("n", F.col("n").alias("p"))
    pointers = first.unionByName(lone).checkpoint(eager=True)
    while True:
        by_key = keyed.join(pointers, "n").groupBy("k").agg(F.min("p").alias("m"))
        offers = keyed.join(by_key, "k").groupBy("n").agg(F.min("m").alias("m"))
        offered = pointers.join(offers, "n")
        moves = (
            offered.select("n", "m")
            .unionByName(offered.select(F.col("p").alias("n"), "m"))
            .groupBy("n").agg(F.min("m").alias("m"))
        )
        moved = pointers.join(moves, "n", "left").select(
            "n", F.least("p", "m").alias("p"), F.col("p").alias("was")
        )
        jump = moved.select(F.col("n").alias("p"), F.col("p").alias("next"))
        moved = moved.join(jump, "p").select("n", F.least("p", "next").alias("p"), "was").checkpoint(eager=True)
        pointers = moved.select("n", "p")
        if moved.where(F.col("p") != F.col("was")).isEmpty():
            return pointers.select(F.col("n").alias(node), F.col("p").alias("label"))
