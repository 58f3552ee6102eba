"""Entry points that run each job and report on a directory of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains
``raw_bookings``, ``raw_listings``, ``raw_hosts``, ``listing_changes`` and ``landing_files`` as
``<name>.parquet``. For queries that need only the first three, it may also be a warehouse.
Jobs that persist tables write them to a new warehouse under ``spark.checkpoint.dir``.
"""
