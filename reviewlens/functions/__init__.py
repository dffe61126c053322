"""Column builders. Each returns a native Spark expression, so it runs inside
whole-stage code generation with no Python worker."""
