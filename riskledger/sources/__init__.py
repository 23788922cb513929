"""Reading and writing raw landing files and the stored day-partitioned tables."""
