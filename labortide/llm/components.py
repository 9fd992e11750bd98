"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labortide.sources.storage import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b``. Each round takes the smallest root
    among an id's neighbours and then that root's own root, so chains shorten by
    jumps. Rounds end when no root changes. Each is written to the session's
    checkpoint folder, so a lost executor costs one round at most.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    roots = roots.select("id", F.least("id", "near").alias("root")).checkpoint()
    while True:
        near = (
            both.join(roots, both.b == roots.id)
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("root").alias("near"))
        )
        nearest = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("id").alias("next"), F.col("root").alias("jump"))
        # The next root may be an id whose own root is smaller.
        after = nearest.join(above, "next", "left").select(
            "id", F.least("next", "jump").alias("root"), (F.least("next", "jump") < F.col("root")).alias("moved")
        )
        after = after.checkpoint()
        roots = after.select("id", "root")
        if after.where("moved").isEmpty():
            return roots
