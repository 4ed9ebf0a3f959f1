"""cohortkit: patient-record analytics on Apache Spark.

The package loads patient CSV deliveries and encounter extracts into lake
tables, flattens FHIR JSON bundles into relational staging tables, runs data
quality checks, ingests observation streams, and computes the demographic and
utilisation reports built on top of them.

Layout:

* ``functions``  Column expressions (dates, names, JSON paths, numbers).
* ``sources``    Readers and writers: CSV, bundles, versioned lake tables.
* ``operators``  DataFrame -> DataFrame building blocks (latest versions,
                 FHIR flattening, checks, histograms, top-k, graphs, ...).
* ``plans``      Jobs over a folder of source tables, one per report.
* ``streaming``  Structured Streaming ingest jobs.
"""

from cohortkit.session import build_session, workspace

__all__ = ["build_session", "workspace"]
