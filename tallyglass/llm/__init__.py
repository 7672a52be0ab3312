"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

Operators take DataFrames with a ``doc_id`` and a ``text`` column. Nothing else in the library depends
on this package.
"""
