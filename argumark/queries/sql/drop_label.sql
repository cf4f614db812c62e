SELECT * EXCLUDE (discourse_effectiveness) FROM rated_discourses
