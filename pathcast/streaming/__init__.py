"""Structured Streaming versions of the job-log and classification jobs.

Each job reads a folder (or file) of Parquet rows as a stream with a declared
schema, keeps its progress and state in a checkpoint folder, and writes to a
table whose final contents equal the batch job's result once every row has
arrived, however the rows were split into batches and whatever their order.
"""
