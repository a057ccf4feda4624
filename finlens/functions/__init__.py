"""Column-level helpers: periods, versions, text, rounding."""
