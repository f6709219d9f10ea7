"""Warehouse layers, from bronze to the dashboard, and the pipeline that refreshes them."""
