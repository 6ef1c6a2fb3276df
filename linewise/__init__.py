"""linewise: batch and streaming analytics over raw line-oriented files on Spark.

The package turns tables of text lines (one row per line of a source file) into
typed records and runs the classic line jobs on them as Spark DataFrame plans:
word frequencies, distinct lines, numbered sorting, two-hop family relations,
factory/address lookups and weather maxima, plus audits, quarantines,
incremental merges and streaming variants of those jobs.

Layout:

* ``sources``   -- reading line tables and text directories, writing text results.
* ``functions`` -- column expressions: tokenising and the line parsers.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the ready-made jobs, each a function of (spark, tables_dir).
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
