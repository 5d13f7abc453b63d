"""DataFrame -> DataFrame operators: staging recipes, cleaning rules, marts,
fraud statistics, temperature extremes, de-duplication, table contracts,
record flattening and table synthesis."""
