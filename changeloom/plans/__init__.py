"""Named jobs over archived member change topics.

Each public function takes ``(spark, tables)``, where ``tables`` is the
folder holding the archived topics and tables as Parquet
(``mysql_topic.parquet``, ``sqlserver_topic.parquet``, ``target_rows.parquet``,
``feed_catalog.parquet``), and returns a bounded DataFrame.
"""
