"""Reports and analyses as DataFrame -> DataFrame functions."""
