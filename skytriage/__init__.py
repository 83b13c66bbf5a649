"""skytriage: airline passenger feedback analytics and triage on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and a few batch and
streaming jobs built from them:

* ``functions``  column expressions (text normalisation, clause splitting,
  lexicon matching, ticket ids)
* ``operators``  table operators (cleaning, triage, tickets, analytics,
  features, models, evaluation, sampling)
* ``sources``    readers and writers (Parquet tables, review CSV, metric files)
* ``plans``      batch jobs and the named queries over a folder of tables
* ``streaming``  Structured Streaming jobs for live reviews and ticket changes

Importing the package starts no session and touches no storage.
"""

__version__ = "0.1.0"
