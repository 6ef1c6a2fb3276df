"""Reusable DataFrame -> DataFrame operators.

* ``parsing``    -- line parsers as table transforms, quarantines and strict guards
* ``aggregates`` -- keyed counts, sums, maxima, DISTINCT and one-per-key
* ``ordering``   -- total order, dense and run-length global numbering
* ``joins``      -- lookups, equi-joins, two-hop self-joins, cogroups, salting
* ``sets``       -- union-distinct and mirrored edges
* ``report``     -- header-per-key text reports
* ``running``    -- running maxima and last known values over a global order
* ``closure``    -- transitive closure with shortest depth
* ``graphs``     -- connected components and cycles
* ``similar``    -- strings one edit apart
"""
