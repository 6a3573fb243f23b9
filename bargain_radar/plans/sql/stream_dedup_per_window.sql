SELECT * FROM dedup_per_window
