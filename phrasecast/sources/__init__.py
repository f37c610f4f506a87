"""Readers and writers: text, count files, SQL tables, stored tables, row dumps and ARPA files."""
