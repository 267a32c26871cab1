"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each query reads the raw tables and uses the clinic's default parameters. Queries that run jobs
write to a new folder under ``spark.checkpoint.dir``. To customize parameters and output locations,
or to report on an already cleaned table, use ``operators`` and ``plans`` directly.
"""
