"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty and
invalid UTF-8 bytes as U+FFFD. Extra columns are ignored or passed through, regardless of their names.
"""
