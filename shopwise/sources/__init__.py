"""Reading and writing the shop's tables and files."""
