"""tagpulse: hashtag and team-mention analytics for short-message feeds on Spark.

The package is a set of DataFrame-to-DataFrame functions plus a few jobs that
read and write tables:

- ``sources``: readers and writers (feed JSON, landed hours, snapshots, teams, exports).
- ``functions``: column expressions (text splitting, time keys, JSON cleaning).
- ``operators``: the counting, ranking and snapshot logic.
- ``streaming``: Structured Streaming ingest and incremental counting.
- ``plans``: whole jobs, each taking a Spark session and the folder of input tables.
"""

__version__ = "0.1.0"
