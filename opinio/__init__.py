"""opinio: review-sentiment and image-classification data work on Spark.

The package turns a landed hotel-review feed into a clean, labelled corpus,
builds text features and classifiers, and prepares, scores and evaluates
image-classifier data. Everything is a DataFrame job:

* ``sources``    readers and writers for the feed, images and metric stores
* ``functions``  column expressions (tokens, text cleaning, number spelling)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  incremental ingest and running profiles
"""

__version__ = "0.1.0"
