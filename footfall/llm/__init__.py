"""Text preprocessing for language models: filtering, deduplication, archiving, sharding and tokenization.

Operators take DataFrames. Document operators read only the ``doc_id`` and ``text`` columns. When an operator
returns its input rows, other columns pass through regardless of name, and an output column overwrites an
input column of the same name. Each module ends with a ``(spark, data_dir)`` job that applies its operator to
a stored table. The rest of the library doesn't depend on this package.
"""
