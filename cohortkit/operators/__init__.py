"""DataFrame -> DataFrame building blocks.  Each takes and returns DataFrames
and is built from Spark's own operators, so Catalyst plans the whole job."""
