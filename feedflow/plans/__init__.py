"""Batch jobs, and the queries that run them over a data folder.

A data folder holds the feed and topic tables as Parquet:
``status_lines`` (raw feed lines), ``topic_records`` (messages on the three
topics), ``stored_users``, ``stored_tweet``, ``stored_retweet`` (entity
tables from earlier ingest runs) and ``window_log`` (a window-count
changelog). Each query function takes ``(spark, data_dir)`` and returns a
DataFrame; those that write put their output under the session's
checkpoint folder.
"""
