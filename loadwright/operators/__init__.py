"""Storage-agnostic DataFrame transformations that take only DataFrames and parameters."""
