"""statlake: box-score metric store and patient-community cohort analytics on Spark.

Every job is a composition of DataFrame operations. ``operators`` holds the
DataFrame-to-DataFrame building blocks, ``sources`` the readers and writers,
``functions`` reusable column expressions, ``plans`` the runnable jobs and
``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
