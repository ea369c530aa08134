"""PySpark analytics jobs for directories of delimited text files."""
