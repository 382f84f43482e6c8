"""Column-level building blocks: quarter labels, CSV record parsing and sampling."""
