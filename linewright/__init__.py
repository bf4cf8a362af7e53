"""linewright: line-oriented batch jobs on Spark.

The package turns raw text lines and raw file stores into DataFrames and back:

* ``functions`` -- column expressions for splitting fields, tokens and lines.
* ``operators`` -- DataFrame-to-DataFrame steps: record tagging, pair parsing,
  word counts, joins, sorts with output positions, sketches.
* ``formats``   -- byte-level lzop container logic (header, blocks, checksums,
  index files) that runs inside Spark tasks.
* ``sources``   -- readers for line tables, plain/gzip/lzop files and file stores.
* ``sinks``     -- writers for tab-separated text, lzop, LZO block streams and
  SequenceFiles.
* ``plans``     -- complete jobs that read a folder of tables and run end to end.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
