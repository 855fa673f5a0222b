"""Zones of interest in geotagged photo exports, built on Spark DataFrames.

The package cleans raw photo-sharing exports (token nulling, first-copy
deduplication, date and bounding-box rules with an audit of every removed
line), groups the clean points into zones (flat k-means, sphere k-means,
great-circle hierarchical clustering, density components) and turns the
result into evaluation figures and map-ready tables.

Sub-packages:

- ``sources``: table, CSV and point-table readers and writers.
- ``functions``: column expressions (missing tokens, number and date parsing,
  great-circle geometry, map styling).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, dedup,
  sampling, radius joins, components, k-means, silhouette, agglomeration).
- ``plans``: named jobs over a folder of tables, one function per job.
- ``streaming``: the cleaner and its counts as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
