"""martline: shop-warehouse, payments and sensor ETL on Spark DataFrames.

The package turns raw document collections, transaction feeds, message
topics and sensor logs into staged, cleaned and mart tables. Every
transformation is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; I/O sits at the edges in ``martline.sources`` and
``martline.streaming``, and ``martline.plans`` wires them into jobs.
"""

__version__ = "0.1.0"
