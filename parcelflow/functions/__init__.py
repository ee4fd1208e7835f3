"""Column expressions for the business rules. All of them compile to built-in Spark functions."""
