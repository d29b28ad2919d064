"""Predefined jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs only pass the directory's tables to the library. Those that persist tables rebuild them in
scratch space; to maintain your own tables, use ``maintenance`` and ``streaming`` directly.
``sql`` holds the reference queries that the tests compare job results against.
"""
