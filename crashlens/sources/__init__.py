"""Readers, decoders and writers for the accident export and the accident feed."""
