"""matchday: a PySpark analytics engine for football player, club, match and transfer data.

Raw landed tables are staged (cleaned and keyed), enriched, merged incrementally
and published as a star schema, with schema contracts, data-quality checks and
table profiling, all expressed as DataFrame jobs.
"""

__version__ = "0.1.0"
