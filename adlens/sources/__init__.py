"""Readers and writers: named tables, raw log text, dictionaries, geocoder answers and sinks."""
