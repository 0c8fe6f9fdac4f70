"""Track recommendation within clusters and evaluation on held-out tracks."""
