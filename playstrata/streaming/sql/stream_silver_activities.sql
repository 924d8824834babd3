WITH {layers}
SELECT * FROM silver_activity
