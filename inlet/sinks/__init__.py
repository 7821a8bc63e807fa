"""Writers: catalog tables, topic logs and the console."""
