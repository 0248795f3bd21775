"""Column expressions shared by the operators: days, buckets, labels, ratios, statistics."""
