"""DataFrame-in, DataFrame-out building blocks.  None of them reads files or knows table paths."""
