"""Jobs that update tables incrementally from incoming batches and extracts, without a rebuild."""
