"""Column-expression helpers: local clock, calendar columns, rounding and label scales."""
