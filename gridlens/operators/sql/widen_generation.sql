-- Wide generation frame: latest delivery per key, one column per catalog type, missing values as 0.
WITH g AS (
    SELECT area, timestamp_utc, energy_type, value_mwh FROM gen_readings
    WHERE energy_type IN ('biomass', 'hydropower', 'wind_offshore', 'wind_onshore', 'photovoltaics', 'other_renewable', 'nuclear', 'lignite', 'hard_coal', 'fossil_gas', 'hydro_pumped_storage', 'other_conventional')
    QUALIFY row_number() OVER (PARTITION BY area, timestamp_utc, energy_type ORDER BY loaded_at DESC) = 1
)
SELECT area, timestamp_utc,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'biomass'), 0.0) AS biomass,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'hydropower'), 0.0) AS hydropower,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'wind_offshore'), 0.0) AS wind_offshore,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'wind_onshore'), 0.0) AS wind_onshore,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'photovoltaics'), 0.0) AS photovoltaics,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'other_renewable'), 0.0) AS other_renewable,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'nuclear'), 0.0) AS nuclear,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'lignite'), 0.0) AS lignite,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'hard_coal'), 0.0) AS hard_coal,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'fossil_gas'), 0.0) AS fossil_gas,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'hydro_pumped_storage'), 0.0) AS hydro_pumped_storage,
       COALESCE(MAX(value_mwh) FILTER (WHERE energy_type = 'other_conventional'), 0.0) AS other_conventional
FROM g GROUP BY area, timestamp_utc
