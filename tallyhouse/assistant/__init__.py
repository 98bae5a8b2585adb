"""Batch question answering for free-text questions in Portuguese or English.

Each question is mapped to symbols by joining against a lexicon and the dimension tables. Its
measure, grouping, direction, filters and periods are then parsed from those symbols in turn.
Questions with unparsed symbols are not answered. The rest are answered together in two scans of
the fact table.
"""
