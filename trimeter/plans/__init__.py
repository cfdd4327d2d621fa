"""Query patterns that keep partitions balanced on large, skewed data. They are independent of ratings, text and points."""
