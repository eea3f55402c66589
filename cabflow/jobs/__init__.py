"""Ready-to-run jobs, each taking ``(spark, source_dir)`` and returning a DataFrame.

* ``deliveries`` - reading, reconciling, typing and checking delivered rows (no writes)
* ``layers`` - building, reading back and reporting on the bronze, silver and gold tables
* ``questions`` - the two questions and their variants (no writes)
* ``maintenance`` - replays, reloads, reprocessing, merges, upserts and landing plans
* ``streams`` - the streaming forms of the layer builds and the questions
* ``traffic`` - trips with their zones: taxis on the road, waits, supply, routes, revenue, forecasts

Beside each job module's jobs sit DuckDB queries stating the rows each job
returns, over the source tables registered as views under their names.
"""
