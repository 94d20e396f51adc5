-- Readings of settled days as of 2024-12-31.
SELECT * FROM completion_production WHERE CAST(DATE_TIME AS DATE) < DATE '2024-12-30'
