"""Readers for the three feeds: HL7 v2 messages, C-CDA documents and CSV extracts."""
