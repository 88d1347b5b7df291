"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface. ``queries`` applies them
to the tables ``documents``, ``pages``, ``embeddings`` and ``labels``. Operators that
match text work on UTF-8 bytes inside the tasks; Spark partitions, shuffles and joins.
"""
