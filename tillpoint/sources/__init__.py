"""Readers for the feed and text-line tables, and file-stream replay."""
