"""Graph algorithms that process the word graphs of all topics at once."""
