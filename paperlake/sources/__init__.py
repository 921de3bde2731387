"""Readers and writers for snapshots, feed responses, seed files, the lake and stored tables."""
