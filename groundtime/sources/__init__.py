"""Readers and writers: the table folder, file listings, workbook grids and sinks."""
