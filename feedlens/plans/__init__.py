"""Jobs: operators wired to tables, with their run parameters and their outputs."""
