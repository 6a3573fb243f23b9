SELECT *, pane - to_minutes(5 * unnest(range(4))) AS window_start FROM valid_sightings
