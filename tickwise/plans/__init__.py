"""End-to-end jobs that read a folder of landed tables and return a DataFrame.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
one Parquet table per name (``poll_log``, ``asset_messages``, ...).
"""
