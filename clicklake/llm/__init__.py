"""Operators that prepare documents and web pages as training data for language models.

Each operator has a module of its own and works on any DataFrame with the named
columns; :mod:`clicklake.llm.queries` applies them to the source tables.
"""
