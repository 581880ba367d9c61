"""Preparing text for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
the runnable jobs ``(spark, data_folder) -> DataFrame`` over the ``documents``
and ``embeddings`` tables.  Nothing outside this package imports it.
"""
