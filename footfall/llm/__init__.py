"""Text corpus preparation for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; see
:mod:`footfall.llm.documents` for how they handle malformed rows. Nothing else in the library
depends on this package.
"""
