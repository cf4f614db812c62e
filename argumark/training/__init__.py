"""Jobs that fit or calibrate models and save them for the scoring jobs."""
