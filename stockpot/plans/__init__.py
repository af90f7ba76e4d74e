"""Batch jobs, with one package per domain.

Each job takes ``(spark, data_dir)``, reads the input tables in that folder and returns its result.
Jobs that publish data also take an output path, which defaults to scratch space.
Most jobs have a companion ``.sql`` file with the equivalent plain SQL query (see ``stockpot.sql``).
"""
