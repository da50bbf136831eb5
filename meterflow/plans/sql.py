"""SQL building blocks shared by the expected-result statements of the jobs (DuckDB dialect)."""

# The latest readings: one row per meter and slot, latest delivery winning
# (ingested_at, then kwh, source_file, household_id; NULL lowest, NaN highest).
LATEST_READINGS_SQL = """
SELECT * FROM meter_readings
QUALIFY row_number() OVER (
  PARTITION BY mpan_id, interval_start_ts
  ORDER BY ingested_at DESC NULLS LAST, kwh DESC NULLS LAST, source_file DESC NULLS LAST,
           household_id DESC NULLS LAST, is_actual DESC NULLS LAST) = 1
"""

# UTC day start of the reading slot, as a timestamp with zone.
UTC_DAY = "(date_trunc('day', interval_start_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"

# UTC calendar date of the reading slot.
UTC_DATE = "CAST(interval_start_ts AT TIME ZONE 'UTC' AS DATE)"

# Sum of kWh exact to four decimals; NaN anywhere makes NaN; all NULL gives NULL.
EXACT_KWH_SUM = ("CASE WHEN bool_or(isnan(kwh)) THEN 'NaN'::DOUBLE "
                 "ELSE sum(CASE WHEN NOT isnan(kwh) THEN kwh::DECIMAL(18,4) END)::DOUBLE END")
