"""Layer builds and their maintenance variants.

* ``bronze`` - landing to bronze: per-layout reads reconciled by name, with lineage
* ``silver`` - bronze to silver: typing, deduplication, quality rules, quarantine, audits
* ``gold`` - the two questions, as DataFrames and Spark SQL, and their gold tables
* ``landing`` - source to landing: plan and executor-side copies of missing files
* ``maintenance`` - replay, month reprocessing, merge into silver, correction upserts
* ``traffic``, ``routes``, ``revenue``, ``demand`` - silver trips with their zones to gold
* ``clustering`` - the trip table laid out for queries by zone and by day
"""
