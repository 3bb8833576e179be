"""Column expressions that use only Spark built-ins and never fail on any input value."""
