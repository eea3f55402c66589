"""cabflow: a PySpark lakehouse for monthly taxi-trip deliveries.

Deliveries land untouched, are unified into a raw *bronze* table with
lineage, cleaned into a typed and deduplicated *silver* table, and
summarised into small *gold* answer tables.  Every step is a plain
``DataFrame -> DataFrame`` function, so the same operators serve batch
jobs, streaming jobs and ad-hoc notebooks.

Package layout:

* ``functions`` - column expressions (casts, calendar parts, rules, means)
* ``operators`` - DataFrame transformations (projections, filters,
  deduplication, unions, aggregates, key-based merges)
* ``sources`` - landing-zone reads, schema checks, file manifests and copies
* ``sinks`` - catalog namespaces and table writes
* ``plans`` - the layer builds and their maintenance variants
* ``streaming`` - the incremental forms of the layer builds and questions
* ``jobs`` - ready-to-run jobs taking ``(spark, source_dir)``, also runnable as
  ``python -m cabflow <job> <source_dir>``
"""

__version__ = "0.1.0"
