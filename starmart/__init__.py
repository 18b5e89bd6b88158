"""starmart: a film-catalog star-schema warehouse built as PySpark DataFrame jobs.

The package cleans two film catalogs (a core catalog of films, people and credits,
and a supplementary feed of title details and ratings), links them, loads a star
schema, answers OLAP questions over it and validates each load. Every job is a
function from DataFrames (or a SparkSession and paths) to a DataFrame, so Catalyst
plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
