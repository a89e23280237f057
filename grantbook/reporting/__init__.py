"""Standard reports: top-N lists, rankings, totals and the wide patent table."""
