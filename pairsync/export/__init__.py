"""Export matches as CSV: internal files for staff and external files for customers."""
