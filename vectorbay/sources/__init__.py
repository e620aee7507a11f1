"""Reading the raw feeds and registry tables, and writing job outputs."""
