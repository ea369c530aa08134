"""Jobs grouped by dataset: movies, trips, videos, staff, products, text, matrices and points.

Functions named ``run_...`` are entry points. They read directories of text files, or tables with
the same content, then write the result and return it as a DataFrame. With ``strict``, a malformed
number fails the job instead of being skipped. The other functions take DataFrames and return
DataFrames or streaming jobs.
"""
