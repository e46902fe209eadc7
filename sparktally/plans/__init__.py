"""Batch jobs. Each query function takes (spark, data_dir) and returns a lazy DataFrame;
each ``run_*`` entry point reads its inputs from paths and writes its outputs."""
