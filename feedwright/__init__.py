"""feedwright: batch curation and reporting jobs for messy customer, transaction,
sales, bid, contact and database feeds, written as Spark DataFrame plans.

The package is organised by role:

* ``functions``  column expressions (name rules, strict number and date parsing)
* ``sources``    readers: feed lines, CSV dialects, lenient JSON, fixed width, JDBC
* ``sinks``      writers: partitioned files, single-file exports, catalog tables
* ``operators``  table transforms: cleansing, joins, ranking, aggregation, audit
* ``plans``      whole jobs that read the feed tables and return a DataFrame
* ``streaming``  Structured Streaming versions of the ingest and spend jobs

Every operator is a plain function over DataFrames so it composes with
``DataFrame.transform``; nothing is evaluated row by row in Python.
"""

__version__ = "0.1.0"
