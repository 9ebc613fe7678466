"""quarry: exam, payment, text, graph and film-question analytics as Spark jobs.

Every public function takes and returns Spark DataFrames (or starts a
Structured Streaming query) so that Catalyst plans the whole job; nothing
is collected to the driver except model parameters and small dictionaries
whose size is checked first.

Sub-packages:

* ``sources``   – table, text, catalog and JDBC readers.
* ``functions`` – Column-level helpers (text splitting, JSON parsing, keys).
* ``operators`` – DataFrame operators: relational helpers, association
  mining, graphs, cell tables, versioned snapshots, question intent and
  model training/scoring.
* ``streaming`` – Structured Streaming sources, idempotent sinks and the
  streaming word-count and payment jobs.
* ``plans``     – ready-made jobs over the exam/payment/film tables, each a
  function ``(spark, root) -> DataFrame``.
"""

__version__ = "0.1.0"
