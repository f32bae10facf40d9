"""Column expressions for JSON parsing, measures, UTC timestamps, geometry and small-matrix linear algebra."""
