"""Jobs over a data-set folder.  Every job takes ``(spark, root)``, where
``root`` holds the source tables as ``<name>.parquet``, and returns a
DataFrame; jobs that publish lake tables write them below the session's
shared work folder (see ``cohortkit.session``)."""
