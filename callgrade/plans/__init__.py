"""End-to-end jobs. Every query function takes ``(spark, data_dir)``, where ``data_dir`` holds
one parquet file per table (``stream_reports.parquet`` and so on), and returns a DataFrame."""
