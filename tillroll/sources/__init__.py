"""Read the shop's tables and write results atomically, so an interrupted job leaves no partial output."""
