"""vivero: a PySpark library that turns a garden-supply retailer's order-entry
extracts into a star-schema data mart and analyses its sales and payments.

Layout:

* ``vivero.sources``   declared extract schemas, readers, staging and publishing
* ``vivero.functions`` column expressions (text cleaning, calendar keys, money)
* ``vivero.operators`` reusable DataFrame operators (surrogate keys, skew-safe
  joins, latest-version selection, slowly changing history, sketches, upserts)
* ``vivero.plans``     the mart model: dimensions, facts, checks and analyses
* ``vivero.streaming`` Structured Streaming jobs over the source feeds
* ``vivero.jobs``      one function per job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
