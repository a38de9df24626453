"""Column expressions that use only built-in Spark functions, so they run in generated code.

Each argument is a column name or any other SQL expression.
"""
