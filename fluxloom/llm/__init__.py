"""Operators that prepare text corpora for language-model training.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this
subpackage.
"""
