"""tillroll: batch and streaming analytics for retail, account and device-log data on Spark.

The package is organised the way a data team usually splits Spark code:

* ``functions``  column expressions (parsing, dates, exact money arithmetic)
* ``operators``  reusable DataFrame building blocks (dedupe, checked broadcast,
  skew-safe list building, top-n, distributed running maximum)
* ``sources`` / ``sinks``  file formats, codecs and the session catalog
* ``plans``      the jobs themselves: a transform from DataFrames to a DataFrame
  plus a runner that reads the inputs and writes the outputs
* ``streaming``  Structured Streaming versions of the log and SKU jobs
* ``jobs``       ``spark-submit`` entry points
"""

__version__ = "0.1.0"
