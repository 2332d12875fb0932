"""Ready-made archive jobs over a folder of Parquet tables.

Each job is a function ``job(spark, base_dir) -> DataFrame``: ``base_dir``
holds one ``<table>.parquet`` per table of the live store (``shops``,
``shop_orders``, ``order_items``, ``order_logs``, ``order_metas``,
``activity_log``, ``call_histories``), the archive store (``archived_orders``,
``archived_order_items``) and the control tables (``archive_schedules``,
``run_events``).  Jobs that write put their output in a fresh folder under
the session's ``spark.checkpoint.dir`` and return what they read back.

Where a job's result can be stated in SQL, the SQL sits beside it as a
module constant named ``<JOB>_SQL``.
"""
