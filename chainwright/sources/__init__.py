"""Readers and writers. Paths may be on any Hadoop file system configured on the cluster."""
