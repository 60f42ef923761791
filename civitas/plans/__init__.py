"""The jobs. Functions named ``*_job`` take ``(spark, source_dir)`` and return a DataFrame."""
