"""Data quality checks and diagnostics for each stage, from annotation to released expression."""
