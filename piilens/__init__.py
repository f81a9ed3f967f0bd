"""piilens: find personal data in Spark tables.

Resolve tables by a ``catalog.schema.table`` pattern, melt their string columns
into cells, run pattern, checksum, deny-list and name-list detectors as Spark
expressions (or a named-entity tagger as batched inference), and score every
column and entity type.
"""

__version__ = "0.1.0"
