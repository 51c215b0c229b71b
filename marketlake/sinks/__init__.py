"""Writers: dated snapshots, partitioned lake tables, CSV exports."""
