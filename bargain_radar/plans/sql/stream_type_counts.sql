SELECT * EXCLUDE (last_seq) FROM type_counts
