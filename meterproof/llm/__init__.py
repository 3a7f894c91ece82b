"""Operators that turn raw documents into training data for language models.

They expect the columns ``doc_id`` (an integer), ``text`` and, where relevant, ``source``. Nothing else
in the library depends on this subpackage.
"""
