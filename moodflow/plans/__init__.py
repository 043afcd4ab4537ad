"""Named jobs: each takes a SparkSession and the folder holding the tables.

The tables are parquet files named after the table (``xml_files.parquet``,
``corpus_lines.parquet``, ``status_lines.parquet``, ``stream_records.parquet``,
``stream_shards.parquet``).  Jobs that write (models, sinks, checkpoints) do
so in a fresh folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
