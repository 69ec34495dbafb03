"""retailflow: retail purchase streams as Spark DataFrame jobs.

The library ingests JSON purchase records, masks card numbers, derives buying
patterns and reward points, keeps running loyalty totals, routes records to
topics by rule, maintains latest-value tables with their changelogs and ranks
share volumes per industry.  Every operator is a plain function from
DataFrame to DataFrame, so the same code runs on a batch table and on a
Structured Streaming input.

Layout:

* ``functions``  -- column expressions (masking, points, banners, wire format)
* ``sources``    -- table and topic readers, JSON decoding and encoding
* ``operators``  -- DataFrame transforms (projections, routing, running
  totals, latest-per-key tables, rankings, slices)
* ``plans``      -- whole jobs over a folder of tables, one function per job
* ``streaming``  -- restartable Structured Streaming runners for the jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
