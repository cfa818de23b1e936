"""Query patterns shared by operators to keep partitions balanced on large, skewed data."""
