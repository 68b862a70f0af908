"""Operators that prepare text for training language models.

Each module holds one operator over a ``documents`` or ``pages`` table and a
thin function ``(spark, tables_dir)`` that applies it to a whole stored table.
"""
