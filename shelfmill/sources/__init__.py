"""Readers and writers for tables, text files, SequenceFiles, pattern files and persisted state."""
