"""Whole jobs over a data folder: each function takes (spark, data_dir) and
returns the job's result as a DataFrame. Side reports a job produces are
written under the session's checkpoint folder."""
