"""Writers: CSV landing, history appends, table overwrites."""
