"""Dashboard reports over the star schema and the silver tables. Sums ignore nulls and return 0 for empty input."""
