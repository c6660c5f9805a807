"""leadforge: turn funding-news pages into ranked sales leads with Spark.

The package is a set of DataFrame -> DataFrame operators:

* ``sources``    readers and writers for raw JSON, lead CSV and the lead table
* ``functions``  column expressions for the extraction and cleaning rules
* ``operators``  page splitting, extraction, cleaning, scoring, loading and queries
* ``plans``      whole jobs that read the named tables of a folder
* ``streaming``  Structured Streaming forms of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
