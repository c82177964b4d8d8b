"""Jobs: each takes a session and the folder holding the seven input tables."""
