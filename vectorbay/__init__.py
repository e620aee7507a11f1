"""vectorbay: vector collections and conversation memory as Spark jobs.

Points, memories and messages are ordinary tables. Ingest, validation,
payload edits, filtered similarity search, nearest-neighbour joins,
profiling, usage reports and streaming ingest are DataFrame operators over
them. See the README for the list of jobs.
"""

__version__ = "0.1.0"
