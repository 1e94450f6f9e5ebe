"""Jobs over the raw arrival records: decoding, profiling, deduplication, amendments, rejects."""
