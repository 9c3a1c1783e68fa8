"""Ready-made runs of the library. Each query is a function of a session and a folder, ``sf_dir``.

The folder holds an exported history, as :class:`tillhouse.sources.history.History` describes it.
A query that stores tables gets a new lakehouse in the shared scratch folder and returns what it
reads back from there. The queries in ``reports``, ``quality`` and ``learning`` store none, and
also take the folder of a running lakehouse.

Where SQL can state a query's result, a DuckDB file lies beside its code.
"""
