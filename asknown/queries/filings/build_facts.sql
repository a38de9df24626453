SELECT * EXCLUDE (segments) FROM segment_facts
