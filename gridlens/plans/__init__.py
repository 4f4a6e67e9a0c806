"""Job plans: table writes, incremental refreshes, the full model build and per-job entry points."""
