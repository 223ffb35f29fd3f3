"""The metrics kept current from the logs read as streams of files."""
