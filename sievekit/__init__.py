"""sievekit: inclusion dependency discovery and set analytics on Spark DataFrames.

Subpackages:
  functions  column expressions (field splitting, bit words, digests)
  sources    delimited folders and line tables in, reports and text lines out
  operators  the DataFrame operators (inclusion, candidates, bitmaps, bloom, chunks)
  plans      end-to-end jobs over a folder of parquet tables
  streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
