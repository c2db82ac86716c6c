"""The jobs: each public function maps DataFrames to a DataFrame.

Functions named after a job that take ``(spark, base)`` read the raw tables under the
folder ``base`` and run the job over all of them.
"""
