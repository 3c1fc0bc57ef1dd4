"""Jobs composed from the operators; each takes a session and an input folder."""
