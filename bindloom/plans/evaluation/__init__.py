"""Model evaluation on scored, labelled molecule-protein pairs."""
