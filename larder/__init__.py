"""Spark-native warehouse for a food-delivery ordering system.

The package turns raw landed extracts of an ordering database (orders, order
lines, payments, reviews and their master tables) into a cleaned lake and a
star schema with slowly changing dimensions, and computes business metrics and
data-quality reports on top of it.  Everything is expressed with DataFrame
operations so that Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``functions`` - column expressions (code normalisation, title case, masking,
  lenient timestamp and number parsing).
* ``operators`` - generic table operators that know nothing about deliveries
  (latest version per key, gap-free surrogate keys, top-n per group, type-2
  history merge, keyed updates, constraint checks).
* ``sources`` - declared table schemas, the landing CSV area, lake snapshots
  and serving sinks.
* ``plans`` - the delivery domain: cleaners, dimensions, the order fact,
  metrics, quality reports, models and the end-to-end loads.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
