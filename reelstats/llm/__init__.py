"""Operators that prepare text collections for training language models.

Each works on a ``documents`` table (``doc_id, text, lang, source, n_chars``) or any table
with the columns its functions name; every other column passes through or is ignored.
"""
