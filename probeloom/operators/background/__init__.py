"""Background correction: each reading is modelled as normal noise plus exponential signal."""
