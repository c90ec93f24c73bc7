"""Period boundaries, comparison periods and business-day counts for a table of dates."""
