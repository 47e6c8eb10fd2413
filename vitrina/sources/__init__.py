"""Readers for the pipeline's inputs: topics, feed files, blocklist files, lake and dump."""
