"""Structured Streaming jobs over logs that arrive as files.

Every job keeps its progress in a checkpoint folder under the job's output root, so a
stopped job restarts where it left off. Outputs are exactly-once:

* appends go to Spark's file sink, whose commit log lists only committed files;
* running aggregates (complete mode) are written per micro-batch as snapshots in the
  commit-marked store, and readers take the newest committed snapshot, so a replayed
  batch is never counted twice.

No watermark is set: late rows are accepted whatever their lateness. The state held is
bounded by the number of groups (days, or destination and cluster pairs), not by rows.
"""
