"""Reusable relational operators over the feed and the corpus."""
