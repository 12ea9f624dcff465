"""DataFrame transformations. Column names are passed as arguments, so they work on any schema."""
