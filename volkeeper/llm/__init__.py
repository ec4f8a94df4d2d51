"""Prepare a text corpus for training language models.

Operators take a DataFrame with at least ``doc_id`` and ``text`` and read only the columns they
document, so extra columns can have any name. IDs may be null and rows may be duplicated:
per-document operators return one output row per input row, and no rows for empty input. Texts are
always processed in full.

Nothing else in the library depends on this package.
"""
