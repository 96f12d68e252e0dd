"""Runnable jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the landed tables as ``<name>.parquet``:
feed_polls, ball_messages, ball_events, analytics_docs and match_info.
"""
