"""Exact and approximate triangle analytics on large follow graphs, built on Spark DataFrames.

Every operator is a function from DataFrames to a DataFrame made of built-in Spark
expressions, so a whole pipeline is one lazy logical plan that Catalyst optimizes and
adaptive query execution re-plans at run time.
"""

__version__ = "0.1.0"
