"""Readers and writers: warehouse tables, configuration, files and run folders."""
