"""Named jobs. Each job is a function ``(spark, data_dir) -> DataFrame`` that
reads the tables it needs from ``data_dir`` (a folder of Parquet tables) and
returns its result without collecting it."""
