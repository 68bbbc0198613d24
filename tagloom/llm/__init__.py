"""Operators that prepare documents for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns
are ignored, whatever their names) and returns a DataFrame.  A null text
counts as an empty one, and every input row gives its own result row unless an
operator says otherwise.
"""
