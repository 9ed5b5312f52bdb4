"""Retail jobs over the landing tables, one ``run_<job>(spark, tables_dir)`` each.

* ``rollup``, ``incremental``, ``intake``  order roll-ups, loads and replay-safe appends
* ``keys``, ``aggregates``, ``approx``     key profiling and (salted) aggregates
* ``batches``                              delivery and per-day reports over current lines
* ``enrich``, ``skew``                     joins, windows and skew-routed operators
* ``layout``                               physical layouts and file sizing
* ``products``, ``customers``, ``returns`` extract loads and reports
* ``streams``                              file-stream jobs
"""
