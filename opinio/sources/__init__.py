"""Readers and writers: the review feed, image tables and files, metric stores."""
