"""Column expressions shared by the operators.  All are built from Spark's
built-in functions, so they stay inside whole-stage code generation."""
