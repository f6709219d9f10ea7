"""Bronze, silver and gold tables of taxi trips, zones and weather, built with Spark."""

__version__ = "0.1.0"
