"""Operators that prepare text corpora for training language models.

Every operator is a function of DataFrames; each module also holds a ready-made job
of (spark, tables_dir) that runs it over the ``documents``, ``pages`` or
``embeddings`` table of a folder.  ``arrow_text`` has the numpy views of text that
they share.
"""
