"""Connected components of an edge list, as repeated DataFrame joins.

Every vertex starts labelled with its own id.  Each round, a vertex takes the
smallest label among itself and its neighbours and hands it on to the vertex
that its old label names, so whole groups join at once.  Then it jumps to the
label of its label (pointer jumping), which halves chains instead of walking
them one hop per round.  Rounds stop when no label changes; the result labels
each vertex with the smallest id in its component.  Between rounds the label
table is written to the shared checkpoint folder, so a lost executor recomputes
one round, not all of them, and no round's query carries anything over from
those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.session import stored


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough; both are used).  Returns ``id``, ``label``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stored(both.where(F.col("src") != F.col("dst")).distinct(), "links")
    labels = stored(vertices.select("id", F.col("id").alias("label")).distinct(), "labels")
    while True:
        # Smallest label over the neighbourhood, for the vertex itself and for the one its label names.
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        handed = labels.join(offered, "id").select(F.explode(F.array("id", "label")).alias("id"), "offer")
        best = handed.groupBy("id").agg(F.min("offer").alias("offer"))
        step = labels.join(best, "id", "left").select("id", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        # Pointer jumping: take the label of the vertex named by the label.
        hop = step.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        new = stored(step.join(hop, "label", "left").select("id", F.least("label", "hop").alias("label"), "old"), "labels")
        labels = new.select("id", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return labels
