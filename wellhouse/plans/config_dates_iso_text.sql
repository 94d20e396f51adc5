-- Local Anchorage configuration dates as UTC ISO 8601 text.
SELECT WELL_KEY, WB_CONFIG_ID, DATE_TIME,
       strftime(timezone('UTC', timezone('America/Anchorage', DATE_TIME)), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS ISO_TEXT
FROM config_registry
