"""Readers and writers: table folders, CSV and JSON files, layers, shares and file layout."""
