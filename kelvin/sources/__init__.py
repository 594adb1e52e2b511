"""Readers: landed tables, text files, landing areas and the message bus."""
