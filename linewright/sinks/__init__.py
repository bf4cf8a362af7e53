"""Writers -- tab-separated text, quarantine tables, lzop with indexes, LZO block streams,
LZO-compressed SequenceFiles -- and the readers that take those files back."""
