"""Readers and writers: landed tables, the ball-event topic, the commentary feed."""
