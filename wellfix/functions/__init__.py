"""Column expressions that use only built-in Spark SQL functions and accept column names or SQL fragments."""
