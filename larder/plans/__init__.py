"""Table loads, the star schema, reports and the whole refresh."""
