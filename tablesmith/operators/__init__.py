"""General DataFrame operators: mapping, profiling, integrity, merges, sketches, models."""
