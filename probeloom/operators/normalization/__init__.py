"""Quantile normalization: map all arrays to a common distribution (Bolstad et al. 2003)."""
