"""Criticality scoring of grid assets on Spark.

The package refines monthly asset snapshots (customer counts, load-serving and
regulatory flags, an asset register and asset ratings) into one criticality
score per asset, and reports on the health and freshness of those snapshots.

Layout:

- ``functions``: ``Column`` builders for reading dirty text and the scoring rules.
- ``operators``: reusable ``DataFrame`` building blocks (snapshots, joins,
  consecutive-period changes, history versions, connected components).
- ``sources``: table readers, CSV landing, catalog tables and partition writes.
- ``plans``: the business jobs built from the above.
- ``streaming``: Structured Streaming versions of landing and totals.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
