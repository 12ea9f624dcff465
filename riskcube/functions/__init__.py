"""Column expression builders that take column names, plus reductions over Arrow batches."""
