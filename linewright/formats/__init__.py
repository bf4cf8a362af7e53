"""Byte-level container formats that Spark tasks parse and write (lzop, index files, lines)."""
