"""marketlens: customer analytics for an online marketplace, on Spark.

The library turns raw order, item, payment, review, product, seller and
location tables into one feature row per customer (the person behind
``customer_unique_id``), trains Spark ML models for repeat buying, freight
cost and delivery time, and reports metrics, confusion matrices, ROC curves
and feature rankings as DataFrames.

Subpackages:

* ``sources``   - declared schemas, table readers, ingest, staged tables,
  versioned model and report stores.
* ``functions`` - column expressions (calendar, distance, safe ratios, text).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``models``    - model specifications, training, AdaBoost, searches.
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
