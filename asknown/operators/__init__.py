"""DataFrame transformations that tolerate data skew.

A single ticker, company or filing may account for much of the data, so rows are pre-aggregated to a
few per key and calendar day before the shuffle. A window partition then holds at most thousands of
rows, regardless of input size. Where pre-aggregation is not possible, operators use ``joins`` or
``ordered.RangePartitionedWindow``, which distribute a hot key across many tasks.
"""
