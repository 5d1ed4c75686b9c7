"""Predefined queries over a landing zone. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that wrap an entire job write its outputs to a new directory under ``spark.checkpoint.dir``
and return the written data; call the job in ``airweft.plans`` directly to set the output paths.
The ``sql`` directory contains a reference SQL implementation of each query with an exact result.
"""
