"""Batch jobs and reports, one module per subject.

Each module contains:

* DataFrame transformations, named with a verb;
* jobs, decorated with ``@job`` and named for their result, which take ``(spark, data_dir)``, read the
  input tables and apply a transformation;
* ``*_SQL`` constants with naive DuckDB reference queries for the same results, used by the tests.
"""
