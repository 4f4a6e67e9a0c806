"""DataFrame operators: deduplication, staging, marts, reports, analyses and quality checks."""
