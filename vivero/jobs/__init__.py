"""Jobs: one function per job, taking ``(spark, source_dir)`` and returning a DataFrame."""
