"""Reports on demand, revenue, routes and weather, by zone and borough."""
