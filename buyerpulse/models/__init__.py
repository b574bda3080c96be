"""Pluggable scorers, encoders and language models, passed to operators as arguments."""
