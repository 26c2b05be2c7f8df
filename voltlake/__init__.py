"""voltlake: a PySpark-native bronze-layer loader.

Sources (landed files, JDBC tables, landed API pages) are shaped into typed,
lineage-stamped bronze tables. Run history, high-water marks, manifests,
data-quality checks and column masking are all plain DataFrame operators, so
every step runs distributed on Spark and is planned by Catalyst.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
