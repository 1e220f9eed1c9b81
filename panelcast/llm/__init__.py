"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column (or the columns they
document), ignore all other columns, and return narrow DataFrames of decisions. Null text is treated
as empty, and a *word* is a sequence of characters other than ASCII whitespace. ``queries`` runs
each operator on a data directory, and ``stages`` applies the decisions to produce documents.
"""
