"""Input tables, file formats and persistent stores."""
