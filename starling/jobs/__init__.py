"""Jobs over a folder of input tables, one function per job, with reference SQL beside them."""
