"""Column expressions for parsing text into typed values and calculating returns."""
