"""Reading stored tables, landed title files and remote services; writing tables."""
