"""Domain-independent DataFrame operators. Each keeps partitions balanced under key skew."""
