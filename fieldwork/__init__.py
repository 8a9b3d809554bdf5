"""fieldwork: batch and streaming analytics on Spark for proximity (contact tracing),
purchase reporting, customer-churn modelling, word counts and LIBSVM export.

Every public function maps DataFrames to DataFrames with the DataFrame/SQL API, so
Catalyst plans the work and it runs unchanged from a laptop to a large cluster.

Layout:
  sources/    declared schemas, table/CSV/text readers and writers
  functions/  column expressions (geometry, parsing, tokens, seeded randomness)
  operators/  reusable operators (radius join, dominance join, prefix scans, metrics, ...)
  plans/      end-to-end jobs that read the input tables and return result DataFrames
  streaming/  Structured Streaming jobs with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
