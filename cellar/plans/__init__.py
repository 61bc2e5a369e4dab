"""Named jobs. Each job takes a SparkSession and the folder holding its input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write tables, models or checkpoints write under the session's shared work folder
(see ``cellar.workspace``), each run into a fresh location.
"""
