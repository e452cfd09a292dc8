"""starforge: a Spark-native layered sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned into silver
tables and published as a gold star schema (two dimensions and one fact).
Everything is expressed with DataFrame operators so that Catalyst plans it and
the same code runs on a laptop or a large cluster.

Subpackages:

* ``functions``  - Column expressions (key folding, code decoding, date parsing,
  amount and price repair).
* ``operators``  - reusable ``DataFrame -> DataFrame`` operators (cleansing,
  joins, windows, dense keys, aggregates, quality-check helpers).
* ``sources``    - readers for raw tables and CSV extracts, and table sinks.
* ``plans``      - the warehouse layers, quality checks and reports composed
  from the operators.
* ``streaming``  - Structured Streaming jobs over delivered sales files and
  customer versions.
* ``jobs``       - one runnable function per job, taking ``(spark, source_dir)``.
"""

EXTRACT_CUTOFF = "2025-01-01 00:00:00"
"""Default run time (``as_of``): the extracts hold orders up to 2024-12-31 and
later daily deliveries start on 2025-01-02.  Production runs pass their own."""

__all__ = ["EXTRACT_CUTOFF"]
