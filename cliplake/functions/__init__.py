"""Column expressions used by the table jobs. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation on the executors."""
