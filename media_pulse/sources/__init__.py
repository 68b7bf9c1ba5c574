"""Reading the landed tables and collector files, and writing staged files and report
tables."""
