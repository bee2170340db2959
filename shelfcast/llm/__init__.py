"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators follow these conventions:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Null ids sort after all other ids.
- Operators that annotate documents return one row per input row, including duplicates.
- Operators that filter documents return the input columns unchanged. Additional columns may have any name.
- An empty corpus produces an empty result with the usual schema.

Vector operators follow these conventions where applicable, plus those documented in ``embeddings``.
"""
