"""Jobs: each reads the tables under a data folder and returns one result DataFrame."""
