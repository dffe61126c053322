"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`reviewlens.llm.queries` applies them to
the shared corpus tables. Nothing outside this package imports it.
"""
