"""Reading inputs (tables, form posts, accept bodies) and writing table snapshots."""
