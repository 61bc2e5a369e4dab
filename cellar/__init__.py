"""cellar: DataFrame jobs that take retail and lab data from raw files to reports and predictions.

The package is a set of plain functions over Spark DataFrames:

* ``cellar.sources``   - file and table reads and writes, catalog registration, SQL.
* ``cellar.functions`` - column expressions (text to number, text to timestamp, names).
* ``cellar.operators`` - cleansing, reporting, profiling, evaluation, run history, models.
* ``cellar.plans``     - the named jobs, each reading its input tables from a folder.
* ``cellar.streaming`` - continuous ingest and scoring with Structured Streaming.
"""

__version__ = "0.1.0"
