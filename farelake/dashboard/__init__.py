"""Six dashboard datasets derived from the gold layer, and the HTML page that displays them."""
