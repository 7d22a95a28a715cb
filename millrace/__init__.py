"""millrace: batch and streaming data jobs written as Spark DataFrame plans.

Subpackages:
  functions  column expressions (field splitting, blank tests, byte encodings)
  sources    readers for tables, text files, delimited records, file listings
  sinks      text writers: delimited records, partitioned and clustered layouts
  operators  reusable transformations (traffic, words, orders, friends, app logs, cells)
  plans      whole jobs over a folder of tables, plus reference SQL for checking them
  streaming  Structured Streaming jobs: running sums, word counts, log landing
"""
