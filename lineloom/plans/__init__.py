"""Predefined plans: functions that take a SparkSession and a tables folder and return a DataFrame.

Plans write any output to a new folder under ``spark.checkpoint.dir``, so they can be run without
overwriting earlier results. Scheduled workloads should call the underlying job in
``lineloom.jobs`` or ``lineloom.streaming`` with a persistent store.
"""
