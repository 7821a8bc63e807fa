"""Session-catalog work: table helpers and the catalog request log."""
