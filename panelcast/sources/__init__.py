"""I/O for declared tables, job outputs, file formats, feeds and the model store."""
