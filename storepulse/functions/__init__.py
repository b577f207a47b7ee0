"""Column expressions: the cleansing and classification rules of listings.

Each function takes and returns ``pyspark.sql.Column`` objects, so rules run
inside whole-stage codegen with no Python in the hot path.
"""
