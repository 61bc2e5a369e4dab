"""Continuous jobs on Structured Streaming: cleanse landing invoice files, score arriving samples.

Both read files as they land, append to a Parquet table through the file sink, and keep a
checkpoint, so a stopped job resumes where it stopped with no row lost or doubled.
"""
