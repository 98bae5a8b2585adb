"""Semantic layer over the star schema: entities, relationships, vocabulary and metric requests."""
