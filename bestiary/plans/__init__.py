"""Warehouse jobs, organized by layer.

A job is a function of ``(spark, data_dir)`` that returns its report as a DataFrame. Jobs that write
tables also take an ``output`` folder; rerunning with the same folder resumes or refreshes those
tables. Each job's DataFrame transformations are defined alongside it.
"""
