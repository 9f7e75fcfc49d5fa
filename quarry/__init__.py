"""quarry: profiling, cleaning and ranking of tables on Spark.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
