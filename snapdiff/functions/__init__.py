"""Column expressions: key equality and hashing, missing values, line parsing and similarity."""
