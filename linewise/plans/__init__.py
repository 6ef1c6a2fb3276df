"""Ready-made jobs over line tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
line table(s) it needs from ``tables_dir`` (``<name>.parquet``) and returns
the lazy result; ``run_*`` functions additionally write text output the way
the line jobs always have.

* ``text``    -- word frequencies over ``text_lines``
* ``lines``   -- distinct lines, frequencies and numbering over ``log_lines``
* ``numbers`` -- integer parsing and the numbered sort over ``number_lines``
* ``kin``     -- family relations over ``kin_edges``
* ``plants``  -- the factory/address tables mixed in ``plant_lines``
* ``weather`` -- fixed-width observations in ``weather_lines``
* ``archive`` -- a typed archive of those observations, by year
* ``search``  -- a search index of ``text_lines``
* ``folders`` -- four of the jobs from text folders to text folders
"""
