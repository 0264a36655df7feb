"""XML data dictionary processing and project idea generation."""
