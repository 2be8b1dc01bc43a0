"""Scalar expression helpers. Each function takes and returns Spark SQL expression strings."""
