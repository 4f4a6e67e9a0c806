-- Raw generation with one row per (area, timestamp_utc, energy_type): the latest delivery.
SELECT timestamp_utc, energy_type, value_mwh, category, date, area, loaded_at
FROM gen_readings
QUALIFY row_number() OVER (PARTITION BY area, timestamp_utc, energy_type ORDER BY loaded_at DESC) = 1
