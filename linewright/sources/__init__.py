"""Readers: line tables, file stores, folders of plain/gzip/lzop text, and split reads of indexed lzop files."""
