SELECT * FROM hourly_metrics WHERE date_trunc('month', hour) = '2024-01-01'
