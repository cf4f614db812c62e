"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they return every input
row with result columns added, treat null text as an empty string, and overwrite input columns that share a name with
a result column. All other columns pass through unchanged, and empty input produces empty output.
"""
