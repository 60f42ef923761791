"""Column expressions built from Spark's built-in functions (all run inside whole-stage codegen,
except the geometry lambdas, which are Spark higher-order functions)."""
