"""Readers, validators and writers for the input tables."""
