"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with at least `doc_id` (an integer) and `text`. Most
scan it more than once, so pass a materialized table. Nothing outside this package depends on it.
"""
