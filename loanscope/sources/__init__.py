"""Readers and writers: loan tables, CSV and text files, the model store and
the run record."""
