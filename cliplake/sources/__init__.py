"""Table readers, the history store layout and export writers."""
