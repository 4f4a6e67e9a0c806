"""Reference SQL (DuckDB dialect) stating what several operators return.

Each file is a plain SELECT over the input tables, or over the named results of
other statements (for example ``energy_balance``).  ``statement`` prepends those
results as common table expressions, so every statement runs stand-alone over
views named like the input tables.  The test suite compares the Spark operators
with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

# Results a statement may refer to by name, and the statement that computes each.
DEPENDS = {
    "daily_summary": ["energy_balance"],
    "hourly_summary": ["energy_balance"],
    "daily_residual_load": ["energy_balance", "daily_summary"],
    "negative_price_analysis": ["energy_balance"],
    "price_correlation": ["energy_balance"],
    "surplus_temporal_pattern": ["energy_balance"],
    "top_greenest_days": ["energy_balance"],
    "hourly_distribution": ["energy_balance"],
    "monthly_surplus_distribution": ["energy_balance"],
    "price_distribution": ["energy_balance"],
    "residual_load_summary": ["energy_balance"],
    "energy_mix_daily": ["energy_mix"],
    "green_energy_kpi": ["energy_balance", "daily_summary"],
    "residual_load_analysis": ["energy_balance", "daily_summary"],
    "price_analysis": ["energy_balance"],
    "renewable_trend": ["energy_mix"],
    "top_greenest_days_compat": ["energy_balance_compat"],
    "residual_load_summary_compat": ["energy_balance_compat"],
    "energy_production_stacked_daily": ["energy_balance"],
    "area_green_ranking": ["energy_balance"],
    "dq_constraints": ["energy_mix"],
    "market_frame": ["clean_exports"],
    "dq_negative_counts": ["clean_exports"],
    "negative_price_calendar": ["clean_exports"],
    "dq_time_gaps": ["clean_exports"],
}
MARKET = ["clean_exports", "market_frame"]
for _name in ["reconcile_residual_load", "surplus_moments", "surplus_calendar_counts", "record_share_moment",
              "green_sufficiency", "daily_green_stats", "price_driver_correlation", "price_by_surplus",
              "price_box_stats"]:
    DEPENDS[_name] = MARKET
for _name in ["record_day_mix"]:
    DEPENDS[_name] = MARKET + ["record_share_moment"]
for _name in ["theoretical_export", "theoretical_export_compat"]:
    DEPENDS[_name] = MARKET + ["record_share_moment", "record_day_mix"]
DEPENDS["green_day_extremes"] = MARKET + ["daily_green_stats"]
DEPENDS["series_window"] = ["clean_exports"]
DEPENDS["event_mix_shift"] = ["clean_exports"]
DEPENDS["green_streaks"] = ["energy_balance"]
DEPENDS["missing_generation_types"] = ["landed_readings"]
for _name in ["backfill_landed_chunks", "load_generation_year", "load_consumption_year", "load_prices_year",
              "missing_series_report", "warehouse_year"]:
    DEPENDS[_name] = ["landed_readings"]
DEPENDS["export_to_raw_generation"] = ["clean_exports"]
DEPENDS["source_reconciliation"] = ["clean_exports", "landed_readings"]
DEPENDS["greenest_day_detail"] = ["energy_balance"]
DEPENDS["energy_production_stacked"] = ["energy_balance"]



def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


# round_half_away(x, n): round to n decimals with halves away from zero, written out
# so that it gives the same doubles as the Spark helper of the same name.
_ROUND = re.compile(r"round_half_away\(")


def _expand_rounding(sql: str) -> str:
    out, pos = [], 0
    for m in _ROUND.finditer(sql):
        if m.start() < pos:
            continue
        depth, i, comma = 1, m.end(), None
        while depth:
            ch = sql[i]
            if ch == "(":
                depth += 1
            elif ch == ")":
                depth -= 1
            elif ch == "," and depth == 1:
                comma = i
            i += 1
        x = _expand_rounding(sql[m.end():comma])
        n = int(sql[comma + 1:i - 1].strip())
        scale = float(10 ** n)
        out.append(sql[pos:m.start()])
        out.append(f"(sign(CAST({x} AS DOUBLE)) * floor(abs(CAST({x} AS DOUBLE)) * {scale} + 0.5) / {scale} + 0.0)")
        pos = i
    out.append(sql[pos:])
    return "".join(out)


def statement(name: str) -> str:
    """The stand-alone statement for ``name``, with the results it uses inlined."""
    deps = DEPENDS.get(name, [])
    if not deps:
        return _expand_rounding(text(name))
    ctes = ",\n".join(f"{d} AS (\n{text(d)}\n)" for d in deps)
    return _expand_rounding(f"WITH {ctes}\nSELECT * FROM (\n{text(name)}\n)")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
