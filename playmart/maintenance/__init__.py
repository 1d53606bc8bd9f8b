"""Jobs that update stored tables from a new delivery. All except appends are safe to rerun."""
