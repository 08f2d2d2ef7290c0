"""Jobs that read a folder of tables and chain operators; each takes ``(spark, data_dir)``."""
