"""Similarity search over reviews, articles and posts, and prompt construction from the results."""
