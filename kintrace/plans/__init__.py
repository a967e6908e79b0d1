"""Lazy query plans that build the contact line list and its intermediate steps across all facilities."""
