"""Graph analytics on the co-inventor network."""
