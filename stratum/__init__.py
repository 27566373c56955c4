"""stratum: layered film-catalogue analytics on Apache Spark.

Monthly tab-separated dumps of a film catalogue (titles, people and credits) move through
landing -> raw -> processed -> curated layers of Parquet tables.  Every job is a plain
DataFrame -> DataFrame function, so Catalyst plans it and the cluster runs it.

Subpackages
-----------
functions   column-level helpers: sentinel nulls, list splitting, year parsing, text keys
operators   reusable table operators: ranking, bridge explosion, graphs, sketches, similarity
sources     reading and writing dumps and layer tables, the layer catalog
plans       the catalogue jobs themselves (cleaning, rankings, reports, quality checks)
streaming   Structured Streaming versions of the ingest and running-count jobs
"""

__version__ = "0.1.0"
