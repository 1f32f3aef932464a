"""Batch jobs that write output: ingestion into the trusted layer, merges and report publishing.

Each job takes DataFrames and an output directory. Its companion query runs the job on a directory of landed tables
and returns its metrics. Without an ``output_dir``, it writes to a new subdirectory of the shared checkpoint directory.
A ``masks`` argument takes the hourly bitmasks from :mod:`fleetpulse.operators.heartbeats`, either freshly computed
or read from the index.
"""
