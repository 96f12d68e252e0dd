"""creaseline: ball-by-ball cricket analytics on Spark.

Raw commentary polls and ball-event topic records go in; validated,
deduplicated ball events, match analytics documents, scorecards, player
records and data-quality reports come out. Every job is a DataFrame plan,
shared by batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
