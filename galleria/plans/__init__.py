"""The catalogue analyses and jobs, each a function of a ``Catalogue``.

Each analysis states which snapshot it reads: questions about the catalogue as
exported read the raw tables, everything else reads the clean snapshot.  Where
an analysis has an independent SQL statement of its result, the statement sits
beside it as a ``*_SQL`` constant (DuckDB dialect, over the raw tables); the
tests compare the two.
"""
