"""Connected components with DataFrames, in few rounds however long the chains.

:func:`components` alternates two steps (large-star and small-star). Every node
links the neighbours above it to the smallest node it knows, then does the same
with itself and the neighbours below it. Each round about halves the distance
to a component's smallest node, so rounds grow with the logarithm of the
longest chain. Every round is checkpointed to the session's checkpoint folder,
which cuts the lineage and keeps a lost executor from recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges``, whose two columns are its ends.

    The label is the smallest node of the component. Rows with a NULL end are
    left out; a row that links a node with itself makes it a component.
    """
    first, second = edges.columns
    links = edges.where(F.col(first).isNotNull() & F.col(second).isNotNull())
    alone = links.where(F.col(first) == F.col(second)).select(F.col(first).alias("node")).distinct().withColumn("label", F.col("node"))
    stars = links.where(F.col(first) != F.col(second)).select(F.greatest(first, second).alias("node"), F.least(first, second).alias("label")).distinct()
    stars, before = stars.checkpoint(), None
    while True:
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if found == before:
            smallest = stars.select(F.col("label").alias("node"), "label").unionByName(alone).distinct()
            return stars.unionByName(smallest.join(stars.select("node"), "node", "left_anti"))
        before = found
        both = stars.unionByName(stars.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.least("node", F.min("label")).alias("least"))
        large = both.where("label > node").join(least, "node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = large.join(least, "node").where("label > least").select(F.col("label").alias("node"), F.col("least").alias("label"))
        stars = small.unionByName(least.withColumnRenamed("least", "label")).distinct().checkpoint()


def min_label_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node of a two-sided graph with the smallest ``left`` value of its component.

    ``edges`` holds (left, right) pairs, for example asset ids and serial
    numbers. NULLs are allowed on either side: a row with one NULL side still
    makes its other value a node. Returns (left nodes with ``label``, right
    nodes with ``label``); a right node without a left one has a NULL label.
    """
    pairs = edges.select(left, right).distinct()
    links = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull()).checkpoint()
    hubs = links.groupBy(right).agg(F.min(left).alias("_hub"))
    found = components(links.join(hubs, right).select(left, "_hub"))
    labels = pairs.where(F.col(left).isNotNull()).select(left).distinct().join(found.withColumnRenamed("node", left), left, "left")
    labels = labels.withColumn("label", F.coalesce("label", left))
    right_labels = hubs.join(found.withColumnRenamed("node", "_hub"), "_hub").select(right, "label")
    return labels, pairs.where(F.col(right).isNotNull()).select(right).distinct().join(right_labels, right, "left")
