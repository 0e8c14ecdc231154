"""Multi-table builds: the star schema with checked keys and ordered writes."""
