"""Column expressions that cleanse, parse and format purchase-order values.

Each function maps Columns to a Column using Spark's built-in functions only,
so all of them stay inside whole-stage code generation.
"""
