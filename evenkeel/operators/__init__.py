"""Reusable DataFrame operators.

* ``aggregate``  mergeable aggregate specs, plain and two-phase (salted) aggregation
* ``profile``    key counts, skew statistics, frequency ranking, hot-key detection
* ``salting``    deterministic salts for hot keys, adaptive salt counts, key splits
* ``joins``      size-checked broadcast, co-partitioned, size-routed, salted, bucketed joins
* ``windows``    plain windows and windows sliced by order range for hot keys
* ``adaptive``   profile-then-route aggregate, join and window
* ``layout``     key hashing, frequency buckets, greedy grouping, salted spread, compaction
* ``ordering``   global ranks and prefix sums without a single-task window
* ``sketches``   theta-sketch distinct counts, quantiles, heavy hitters, sampling
* ``sizing``     row-size estimates and the proof that gates a broadcast
"""
