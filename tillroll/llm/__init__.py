"""Operators that turn a raw corpus into training data for language models.

Text operators read the ``doc_id`` and ``text`` columns. Reporting operators return ``doc_id`` plus their
computed columns and ignore all other input columns. Operators that filter or rewrite documents preserve the
input columns. In both cases, extra input columns never affect the result, regardless of their names.

``queries`` applies each operator to a folder of tables.
"""
