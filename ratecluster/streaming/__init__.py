"""Structured Streaming jobs: running user statistics, a live top-products list
and per-cluster counts of streamed points."""
