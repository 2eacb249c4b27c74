"""cliplake: a clipboard-history engine on Spark DataFrames.

Captures arrive as multi-format offers (a table of parts or a stream of whole
offers). The engine picks the best format of each capture, normalizes it into a
flat record, fingerprints it, keeps the first copy of each fingerprint, stores
image bytes once by content hash, and maintains a positional inverted index for
BM25-ranked word and prefix search with a substring fallback. Export, restore
and purge jobs work on the same tables.

Sub-packages:

- ``functions``: Column expressions (hashing, text folding, previews, JSON).
- ``sources``: table readers, the history store layout and export writers.
- ``operators``: DataFrame-to-DataFrame operators (normalize, ingest, index,
  search, purge, restore).
- ``plans``: end-to-end jobs that read and write tables.
- ``streaming``: Structured Streaming ingest of live offers.
"""

__version__ = "0.1.0"
