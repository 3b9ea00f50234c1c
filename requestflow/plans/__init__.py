"""Jobs composed from the operators: backfill, daily load, clean, reporting, report."""
