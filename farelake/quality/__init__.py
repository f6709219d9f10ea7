"""Reports on data quality issues and on where cleaning drops rows."""
