"""Structured Streaming ingest jobs.

Every job reads a folder of landed files with a fixed schema, keeps its
progress in a checkpoint, and applies each micro-batch with ``foreachBatch``
in a way that is safe to replay: append-style outputs overwrite their own
``batch_id`` partition, and upserts republish the whole current table as a
new load (see ``cohortkit.sources.lake``).  A stopped job restarted on the
same checkpoint neither loses nor repeats a file.
"""
