"""Predefined queries over a folder of the shop's tables.

Each is a function ``(spark, data_dir) -> DataFrame``; :class:`footfall.sources.tables.Tables`
describes the folder layout. Queries that write data use a new folder under
``spark.checkpoint.dir``, and streaming queries run their job until all input is consumed.
Where a query can be expressed in plain SQL, ``sql/<name>.sql`` holds the equivalent.
"""
