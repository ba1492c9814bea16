"""Spark jobs that build, maintain and analyse a catalogue of nested film documents."""

__version__ = "0.1.0"
