"""Summarization of probe intensities into one log2 expression value per target and sample.

A target's probes form a matrix with one row per sample. Small matrices are fitted in batches
within tasks; a matrix too large for one task is fitted using Spark joins and aggregations.
"""
