"""tailpipe: online linear regression on vehicle emission records with Spark.

The library reads vehicle records from tables, CSV files, landed
newline-delimited JSON and message-broker frames, packs and unpacks batched
JSON messages, cleans and encodes features, trains a linear model online one
batch at a time with the sequential SGD recurrence spread across executors,
keeps a versioned model table with its error history, and scores records and
prediction requests in bulk or as they stream in.

Sub-packages:

* ``functions`` -- column expressions: features, JSON codec, display formats.
* ``sources``   -- readers and writers for tables, CSV, landed lines, broker frames.
* ``operators`` -- reusable DataFrame operators: positions, scoring, SGD.
* ``plans``     -- the batch jobs, one function per job.
* ``streaming`` -- Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
