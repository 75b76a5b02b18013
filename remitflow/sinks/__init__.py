"""Writers: replay-safe batch-partitioned tables, atomic table replacement,
text exports and the external graph-database writer."""
