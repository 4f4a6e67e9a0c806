"""gridlens: Spark-native analytics for quarter-hour electricity-market time series.

The package turns landed generation, consumption and day-ahead price data into
deduplicated raw tables, Berlin-local staging tables, an hourly energy-balance
fact, a slot-level energy mix and a family of reports on renewable coverage,
surplus periods, negative prices and data quality.  Every operator is a function
from DataFrames to a DataFrame, so Catalyst plans each report as one query.
"""

from gridlens.settings import Settings, DEFAULT

__all__ = ["Settings", "DEFAULT"]
