"""Named analytics jobs.

Each job is a function ``(spark, data_dir, **params) -> DataFrame`` reading
the tables it needs from ``data_dir`` (``<table>.parquet`` per table), plus a
``<job>_of(df, ...)`` form taking an already loaded DataFrame.

* ``behavior``: the typed behaviour log (hot items, active and frequent users).
* ``behavior_csv``: the same analytics from raw CSV lines, with a quarantine.
* ``clicks``: page clicks (top urls, unique visitors, sessions, rolling counts).
* ``words``: tokenising and word counting.
* ``misc``: color tags, persons and typed counter feeds.
* ``custom``: jobs driven by user-supplied functions.
"""
