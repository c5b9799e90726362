"""tagpulse: hashtag analytics over tables and streams of short posts, on Spark.

The package reads raw JSON feeds or relayed text lines, sets malformed
records aside, filters posts by language, location and tracked terms,
keeps exact running hashtag totals, ranks them into leaderboards and
publishes dashboard snapshots.  Every step is a DataFrame transformation
so the same operators serve batch jobs and Structured Streaming.

Layout:
  sources/    declared schemas, table and stream readers, sinks
  functions/  column expressions (tokenizing, JSON records, form bodies)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named analyses over a folder of tables
  streaming/  Structured Streaming jobs and their entry points
"""

__version__ = "0.1.0"
