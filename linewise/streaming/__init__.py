"""Structured Streaming versions of the line jobs.

Sources are folders where files of a line table land (Parquet with the
line-table columns).  Every job keeps its progress in a checkpoint folder, so
a stopped job resumes where it left off, and writes its output either through
the exactly-once file sink or, for running aggregates, through
``foreachBatch`` into a folder per micro-batch id, which a replayed batch
simply overwrites.
"""
