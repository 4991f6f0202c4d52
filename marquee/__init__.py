"""Movie-catalogue analytics on Apache Spark.

The package turns raw movie, keyword and rating exports into reports, validation
tables and models.  Every job is a lazy DataFrame plan: cells are cleaned and
decoded with built-in Spark expressions, grouped with partial aggregation and
shuffled once per report, so the same code runs on a laptop and on a cluster.

Layout:

* ``marquee.functions`` - column expressions: list decoding, number and date cleaning.
* ``marquee.sources``   - readers for the exports and writers for report tables.
* ``marquee.operators`` - reusable DataFrame operators (unnest, latest version,
  top-n per group, current ratings, similarity search, components, sketches).
* ``marquee.plans``     - the reports and analyses, as DataFrame -> DataFrame functions.
* ``marquee.streaming`` - the same counts kept current from streaming input.
* ``marquee.jobs``      - one function per job taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
