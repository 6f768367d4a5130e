"""Column expressions for text, money, dates and tax IDs. All of them run inside the JVM.

Column arguments annotated as plain ``str`` accept a column name or a SQL expression.
"""
