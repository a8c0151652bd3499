"""Query plans: each function takes ``(spark, root)``, reads the store's tables
under ``root`` and returns the query's DataFrame without executing it."""
